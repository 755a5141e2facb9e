"""Find benchmark passages in documents by winnowing.

Every run of ``span_words`` words that a document shares with a benchmark item
is found. Both sides keep only the smallest phrase hash of each sliding window;
a shared run holds at least one whole window, so both sides keep the same
phrase of it. Documents are matched on these fingerprints first, and each match
is then extended to the whole shared runs around it.

Benchmark text is small next to the documents: it is indexed in blocks of at
most ``block_words`` words, and each task matches its documents with one block
after the other. Documents are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ridelens.llm.tables import by_small_batches, unused_prefix
from ridelens.llm.words import ALPHANUMERIC, hashed_words, phrase_hashes, phrase_starts

#: Words in a fingerprinted phrase.
PHRASE_WORDS = 5

#: What is found out about each document.
REPORT = {
    "n_words": LongType(),
    "n_hit": LongType(),
    "n_items": LongType(),
    "items_sha256": StringType(),
    "contaminated": BooleanType(),
}


def winnow(phrases: np.ndarray, text_of: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash in each window of ``window`` phrases of one text (the last of equal ones)."""
    n = len(phrases) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    least, at = phrases[:n].copy(), np.arange(n)
    for k in range(1, window):
        later = phrases[k : k + n]
        lower = later <= least
        least = np.where(lower, later, least)
        at[lower] = np.flatnonzero(lower) + k
    return np.unique(at[text_of[:n] == text_of[window - 1 :]])


class _Block:
    """Lookup tables of some benchmark items."""

    def __init__(self, items: list[tuple[int | None, str | None]], span_words: int):
        self.ids = [i for i, _ in items]
        self.span_words = span_words
        spans: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        fingerprints = []
        for part, words, counts in hashed_words(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC, True):
            begins = np.cumsum(counts) - counts
            for k, (begin, count) in enumerate(zip(begins.tolist(), counts.tolist())):
                if not count:
                    continue
                own, size = words[begin : begin + count], min(count, span_words)
                hashes = np.unique(phrase_hashes(own, size))
                spans.setdefault(size, []).append((hashes, np.full(len(hashes), part.start + k)))
                if size == span_words:
                    grams = phrase_hashes(own, PHRASE_WORDS)
                    fingerprints.append(grams[winnow(grams, np.zeros(len(grams)), span_words - PHRASE_WORDS + 1)])
        self.fingerprints = np.unique(np.concatenate(fingerprints)) if fingerprints else np.zeros(0, np.uint64)
        self.spans = {}
        for size, pairs in spans.items():
            hashes, item = (np.concatenate(x) for x in zip(*pairs))
            order = np.argsort(hashes, kind="stable")
            self.spans[size] = hashes[order], item[order]


def _members(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return sorted_values[at] == wanted


def _shared_spans(words: np.ndarray, counts: np.ndarray, block: _Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Size, start positions and hashes of the document spans that occur in the block."""
    for size, (known, _) in block.spans.items():
        spans = phrase_hashes(words, size)
        if size == block.span_words:
            window = size - PHRASE_WORDS + 1
            at, text = phrase_starts(counts, PHRASE_WORDS)
            grams = phrase_hashes(words, PHRASE_WORDS)[at]
            kept = winnow(grams, text, window)
            matched = at[kept[_members(block.fingerprints, grams[kept])]]
            around = np.unique((matched[:, None] - np.arange(window)).ravel())
            around = around[(around >= 0) & (around < len(spans))]
            ends = np.cumsum(counts)
            own = np.searchsorted(ends, around, side="right") == np.searchsorted(ends, around + size - 1, side="right")
            starts = around[own]
        else:
            starts, _ = phrase_starts(counts, size)
        starts = starts[_members(known, spans[starts])]
        yield size, starts, spans[starts]


def _digest(ids: set) -> str:
    return hashlib.sha256(",".join(sorted(str(i) for i in ids)).encode()).hexdigest()


def _reported(
    docs: DataFrame,
    kept: list[str],
    benchmark: DataFrame,
    text_col: str,
    item_col: str,
    item_text_col: str,
    span_words: int,
    block_words: int,
) -> DataFrame:
    """The columns ``kept`` of every document, followed by those of ``REPORT`` with an unused prefix before their names."""
    spark = docs.sparkSession
    blocks, pending, words = [], [], 0
    items = benchmark.select(F.col(item_col).cast("long"), F.col(item_text_col).cast("string"))
    for item, text in items.toLocalIterator():
        pending.append((item, text))
        words += len(text or "") // 2 + 1
        if words >= block_words:
            blocks.append(spark.sparkContext.broadcast(_Block(pending, span_words)))
            pending, words = [], 0
    if pending:
        blocks.append(spark.sparkContext.broadcast(_Block(pending, span_words)))

    at = kept.index(text_col) if text_col in kept else len(kept)
    rows = docs.select(*kept) if text_col in kept else docs.select(*kept, text_col)
    fields = [docs.schema[c] for c in kept]
    fields += [StructField(unused_prefix(docs) + c, kind) for c, kind in REPORT.items()]
    names = [f.name for f in fields]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            n_words, n_hit = np.zeros(n, np.int64), np.zeros(n, np.int64)
            found: dict[int, set] = {}
            parts = list(hashed_words(batch.column(at), ALPHANUMERIC, True))
            covers = [np.zeros(len(hashes) + 1, np.int64) for _, hashes, _ in parts]
            for block in blocks:
                index = block.value
                for (part, hashes, counts), cover in zip(parts, covers):
                    ends = np.cumsum(counts)
                    for size, starts, spans in _shared_spans(hashes, counts, index):
                        np.add.at(cover, starts, 1)
                        np.add.at(cover, starts + size, -1)
                        known, item = index.spans[size]
                        low, high = np.searchsorted(known, spans), np.searchsorted(known, spans, side="right")
                        texts = np.searchsorted(ends, starts, side="right")
                        for doc, a, b in set(zip(texts.tolist(), low.tolist(), high.tolist())):
                            found.setdefault(part.start + doc, set()).update(
                                i for i in (index.ids[k] for k in item[a:b]) if i is not None
                            )
                if len(blocks) > 1:
                    vars(block).pop("_value", None)  # a worker holds one block at a time
            for (part, _, counts), cover in zip(parts, covers):
                ends = np.cumsum(counts)
                hit = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
                n_words[part] = counts
                n_hit[part] = hit[ends] - hit[ends - counts]
            ids = [found.get(i, set()) for i in range(n)]
            nothing = _digest(set())
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[: len(kept)],
                    pa.array(n_words),
                    pa.array(n_hit),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([_digest(x) if x else nothing for x in ids], pa.string()),
                    pa.array(n_hit > 0),
                ],
                names,
            )

    return by_small_batches(rows).mapInArrow(match, StructType(fields))


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    span_words: int = 10,
    block_words: int = 4_000_000,
) -> DataFrame:
    """One row per document row: how many of its words lie in spans shared with benchmark items, and which items.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    folded. An item shorter than ``span_words`` counts when it occurs whole.
    Null and empty texts have no words and are clean; an empty benchmark leaves
    every document clean. Items without an id count as hits but are not listed;
    repeated item ids count once. Repeated document rows each get their row, and
    a null document id stays null.
    """
    found = _reported(docs, [id_col], benchmark, text_col, item_col, item_text_col, span_words, block_words)
    return found.select(F.col(id_col).cast("long").alias("doc_id"), *[F.col(unused_prefix(docs) + c).alias(c) for c in REPORT])


def drop_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    span_words: int = 10,
    block_words: int = 4_000_000,
) -> DataFrame:
    """The documents that share no span with the benchmark, with all their columns; see :func:`find_benchmark_text`."""
    found = _reported(docs, docs.columns, benchmark, text_col, item_col, item_text_col, span_words, block_words)
    return found.where(~F.col(unused_prefix(docs) + "contaminated")).select(*docs.columns)
