"""Vectorised word hashing on Arrow string columns.

Words are hashed straight from the UTF-8 buffer of a batch, so no Python string
is made per word. Equal words have equal hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed together until they reach this many bytes; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PHRASE_STEP = 0xD6E8FEB86659FD93


def _byte_table(is_word) -> np.ndarray:
    return np.fromiter((is_word(b) for b in range(256)), dtype=bool, count=256)


#: Words are runs of anything but ASCII white space.
SPACED = _byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words are runs of ASCII letters, ASCII digits and everything beyond ASCII.
ALPHANUMERIC = _byte_table(lambda b: b >= 0x80 or chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values one to one, so that near values end up far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(length, _STEP, dtype=np.uint64)
    down = np.full(length, _STEP_INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and where each text starts in them (one more for the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    starts = starts.astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), starts


def _hash_chunk(data: np.ndarray, starts: np.ndarray, is_word: np.ndarray, lower: bool):
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(starts) - 1, np.int64)
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = starts[(starts > 0) & (starts < n)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last)
    up, down = _powers(max(CHUNK_BYTES, 1 << (n - 1).bit_length()))
    total = np.cumsum(_byte_values(lower)[data] * up[:n], dtype=np.uint64)
    before = np.where(begin > 0, total[begin - 1], np.uint64(0))
    hashes = mix((total[end] - before) * down[begin] + (end - begin + 1).astype(np.uint64))
    return hashes, np.diff(np.searchsorted(begin, starts))


def hashed_words(
    texts: pa.Array, is_word: np.ndarray = SPACED, lower: bool = False
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Hash every word of every text, a chunk of texts at a time.

    Yields the slice of texts, the 64-bit hashes of their words in order, and
    the number of words of each text. Null counts as empty. ``lower`` folds the
    letters A-Z.
    """
    data, starts = _buffer(texts)
    i, n = 0, len(starts) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + CHUNK_BYTES, side="right")) - 1)
        yield slice(i, j), *_hash_chunk(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i], is_word, lower)
        i = j


def phrase_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on, for every position that has as many after it."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out += words[k : k + n] * np.uint64(pow(_PHRASE_STEP, k + 1, 1 << 64))
    return mix(out)


def phrase_starts(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all phrases of ``size`` words that stay within one text, and the text of each."""
    per_text = np.maximum(counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    begin = np.cumsum(counts) - counts
    inner = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    return begin[text] + inner, text
