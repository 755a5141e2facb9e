"""Score text with a Katz backoff model learnt from the same corpus.

Phrases of up to ``order`` words are counted. Small counts are discounted as
Good and Turing estimate, and what this frees goes to words not seen after a
context, in proportion to the model of one word less, so that the chances of
all words after a context add up to one.

No task holds the whole model. Documents are cut into blocks; a block asks for
each different phrase it holds once. Phrases are dealt to buckets by hash,
where their counts are added up, and every block gets its answers in the order
in which it asked. The backoff weights of contexts are added up the same way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.tables import by_small_batches, written
from ridelens.llm.words import hashed_words, mix

#: Counts up to this one are discounted.
DISCOUNTED = 5

START, END = np.uint64(0x5157), np.uint64(0xE4D5)
_STEP = np.uint64(0xA24BAED4963EE407)

BLOCKS = "block long, doc_ids array<long>, trained array<boolean>, lengths array<long>, vocabulary binary, tokens binary"
#: What a block asks a bucket, or a bucket answers. Level 1 is single words; contexts have negative levels.
NOTES = "bucket long, block long, level int, keys binary, numbers binary"
ANSWERS = "bucket long, block long, level int, numbers binary, totals array<long>"
SCORES = "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers as compressed byte planes."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _restored(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _steps(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=np.uint64(0))


def _blocks(docs: DataFrame, block_words: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), 0
        ids, trained, lengths, words, size = [], [], [], [], 0

        def block() -> pa.RecordBatch:
            vocabulary, tokens, times = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
            often_first = np.argsort(-times, kind="stable")  # small numbers for common words compress well
            rank = np.empty(len(often_first), np.uint32)
            rank[often_first] = np.arange(len(often_first), dtype=np.uint32)
            row = [(part << 32) + made, np.concatenate(ids).tolist(), np.concatenate(trained).tolist(), np.concatenate(lengths).tolist()]
            row += [_squeezed(vocabulary[often_first]), _squeezed(rank[tokens])]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names)

        for batch in batches:
            doc_ids, flags = (np.array(batch.column(k).to_pylist(), object) for k in (0, 1))
            for rows, hashes, counts in hashed_words(batch.column(2), lower=True):
                ids.append(doc_ids[rows])
                trained.append(flags[rows])
                words.append(np.insert(hashes, np.cumsum(counts), END))
                lengths.append(counts + 1)
                size += len(words[-1])
                if size >= block_words:
                    yield block()
                    ids, trained, lengths, words, size, made = [], [], [], [], 0, made + 1
        if size:
            yield block()

    names = [c.split()[0] for c in BLOCKS.split(", ")]
    return by_small_batches(docs).mapInArrow(cut, BLOCKS)


class _Block:
    """A block's documents, with the phrases and contexts of each level at every token."""

    def __init__(self, row: dict, order: int):
        self.id, self.lengths = row["block"], np.array(row["lengths"])
        self.trained = np.repeat(np.array(row["trained"], bool), self.lengths)
        words = _restored(row["vocabulary"], np.uint64)[_restored(row["tokens"], np.uint32)]
        inner = np.arange(len(words)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        keys = {1: words}
        for level in range(2, order + 1):
            context = np.full(len(words), np.uint64(level))
            for back in range(level - 1, 0, -1):
                context = mix(context * _STEP + np.where(inner >= back, np.roll(words, back), START))
            keys[-level], keys[level] = context, mix(context * _STEP + words)
        #: By level: the different keys in ascending order, a place of each, and the number of the key at each token.
        self.keys = {level: np.unique(k, return_index=True, return_inverse=True) for level, k in keys.items()}

    def notes(self, level: int, numbers: np.ndarray, buckets: int) -> Iterator[tuple]:
        """One note to every bucket that has keys of this level; ``numbers`` has a row for each key."""
        keys = self.keys[level][0]
        ends = np.searchsorted(keys >> np.uint64(40), (np.arange(1, buckets + 1, dtype=np.uint64) << np.uint64(24)) // np.uint64(buckets))
        for bucket, (a, b) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
            if a < b:
                yield bucket, self.id, level, _squeezed(_steps(keys[a:b])), _squeezed(np.ascontiguousarray(numbers[a:b]))


def _note_batch(notes: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    columns = zip(*notes) if notes else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in NOTES.split(", ")])


def _merged(notes: pa.Table, width: int, kind: type):
    """All keys noted for a bucket: the number of each noted key, its numbers, and where each note ends."""
    keys = [np.cumsum(_restored(k.as_py(), np.uint64), dtype=np.uint64) for k in notes["keys"]]
    numbers = np.concatenate([_restored(n.as_py(), kind).reshape(-1, width) for n in notes["numbers"]])
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    return which, numbers, np.cumsum([len(k) for k in keys])


def _answers(notes: pa.Table, numbers: np.ndarray, ends: np.ndarray, totals: list[int]) -> pa.Table:
    parts = [_squeezed(np.ascontiguousarray(x)) for x in np.split(numbers, ends[:-1])]
    sums = [totals] + [[0] * len(totals)] * (len(parts) - 1)
    columns = [notes["bucket"], notes["block"], notes["level"], pa.array(parts, pa.binary()), pa.array(sums, pa.list_(pa.int64()))]
    return pa.table(columns, [c.split()[0] for c in ANSWERS.split(", ")])


def _add_counts(notes: pa.Table) -> pa.Table:
    """Twice the count of every key in all training text, plus one for the first block that has it there."""
    notes = notes.sort_by("block")
    which, own, ends = _merged(notes, 1, np.uint32)
    own = own[:, 0]
    counts = np.bincount(which, own).astype(np.int64)
    first = np.full(len(counts), len(which))
    noted = np.flatnonzero(own)
    np.minimum.at(first, which[noted], noted)
    answer = 2 * counts[which]
    answer[first[first < len(which)]] += 1
    small = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
    return _answers(notes, answer, ends, [int(counts.sum()), int((counts > 0).sum()), *small.tolist()])


def _add_contexts(notes: pa.Table) -> pa.Table:
    """Count and backoff weight of every context."""
    notes = notes.sort_by("block")
    which, sums, ends = _merged(notes, 3, np.float64)
    seen, discounted, lower = (np.bincount(which, column) for column in sums.T)
    total = np.where(discounted > seen * (1 - 1e-9), seen + 1, seen)  # leave something where nothing is discounted
    weight = np.where(seen > 0, (1 - discounted / np.maximum(total, 1)) / np.maximum(1 - lower, 1e-12), 1.0)
    return _answers(notes, np.stack([total, weight], axis=1)[which], ends, [])


def discounts(of_count: Sequence[int]) -> np.ndarray:
    """What is left of each count by Good and Turing, from how many phrases have count 1, 2 and so on.

    Where the corpus is too small for sensible estimates, half a count is taken off.
    """
    n = np.maximum(np.array(of_count, float), 1e-9)
    r = np.arange(1, len(n))
    past = len(n) * n[-1] / n[0]
    left = ((r + 1) * n[1:] / n[:-1] / r - past) / (1 - past) if past < 1 else np.zeros(len(r))
    return np.concatenate([[0], np.where((left > 0) & (left < 1), left, 1 - 0.5 / r), [1.0]])


def _chances(block: _Block, answers: pa.Table, totals: dict[int, list[int]], upto: int):
    """Chance of every token by phrases of up to ``upto`` words, its chance by itself, and the answers."""
    got: dict[int, np.ndarray] = {}
    rows = answers.sort_by("bucket")
    for level in {*rows["level"].to_pylist()}:
        own = rows.filter(pa.compute.equal(rows["level"], level))["numbers"]
        got[level] = np.concatenate([_restored(x.as_py(), np.int64 if level > 0 else np.float64) for x in own])
        got[level] = got[level] if level > 0 else got[level].reshape(-1, 2)
    tokens, different = totals[1][:2]
    single = ((got[1] >> 1) + 0.5)[block.keys[1][2]] / (tokens + 0.5 * (different + 1))
    chance = single
    for level in range(2, upto + 1):
        count = (got[level] >> 1)[block.keys[level][2]]
        total, weight = got[-level][block.keys[-level][2]].T
        kept = discounts(totals[level][2:])[np.minimum(count, DISCOUNTED + 1)]
        chance = np.where(count > 0, kept * count / np.maximum(total, 1), weight * chance)
    return chance, single, got


def score_text(
    docs: DataFrame,
    trained: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 2,
    block_words: int = 1_500_000,
) -> DataFrame:
    """Log10 probability of every document: one row per document row, in the columns ``SCORES``.

    Rows for which the SQL condition ``trained`` holds teach the model. Words are
    split at white space, A-Z folded, and an end follows the last one. ``n_known``
    tokens occur in the training text, which has ``train_tokens``; ``base_score``
    is by single words alone. Null and empty texts are one end. Without training
    text every word is equally unlikely.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.expr(trained), F.lit(False)).alias("trained"),
        F.col(text_col).cast("string").alias("text"),
    )
    blocks = written(_blocks(rows, block_words), "blocks")
    buckets = max(64, 1 << blocks.count().bit_length())

    def ask_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = _Block(batch.slice(k, 1).to_pylist()[0], order)
                for level in range(1, order + 1):
                    keys, _, which = block.keys[level]
                    own = np.bincount(which, block.trained, len(keys)).astype(np.uint32)
                    yield _note_batch(list(block.notes(level, own, buckets)))

    notes = by_small_batches(blocks, 1).mapInArrow(ask_counts, NOTES)
    answers = written(notes.groupBy("level", "bucket").applyInArrow(_add_counts, ANSWERS), "counts")
    width = DISCOUNTED + 3
    sums = answers.groupBy("level").agg(*[F.sum(F.get("totals", F.lit(k))).alias(f"n{k}") for k in range(width)]).collect()
    totals = {level: [0] * width for level in range(1, order + 1)} | {r.level: list(r[1:]) for r in sums}
    answers = answers.drop("totals")

    def ask_contexts(level: int):
        def ask(own: pa.Table, answers: pa.Table) -> pa.Table:
            block = _Block(own.to_pylist()[0], order)
            chance, _, got = _chances(block, answers, totals, level - 1)
            mine = np.flatnonzero(got[level] & 1)
            places, count = block.keys[level][1][mine], (got[level] >> 1)[mine]
            kept = discounts(totals[level][2:])[np.minimum(count, DISCOUNTED + 1)]
            keys, _, which = block.keys[-level]
            add = lambda x: np.bincount(which[places], x, len(keys))
            sums = np.stack([add(count), add(kept * count), add(chance[places])], axis=1)
            return pa.Table.from_batches([_note_batch(list(block.notes(-level, sums, buckets)))])

        return ask

    for level in range(2, order + 1):
        notes = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(ask_contexts(level), NOTES)
        found = written(notes.groupBy("level", "bucket").applyInArrow(_add_contexts, ANSWERS).drop("totals"), "contexts")
        answers = answers.union(found)

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        block = _Block(row, order)
        chance, single, got = _chances(block, answers, totals, order)
        begins = np.cumsum(block.lengths) - block.lengths
        known = (got[1] > 1)[block.keys[1][2]]
        columns = [
            pa.array(row["doc_ids"], pa.int64()), pa.array(row["trained"], pa.bool_()), pa.array(block.lengths),
            pa.array(np.add.reduceat(known.astype(np.int64), begins)), pa.array([totals[1][0]] * len(begins), pa.int64()),
            pa.array(np.add.reduceat(np.log10(single), begins)), pa.array(np.add.reduceat(np.log10(chance), begins)),
        ]
        return pa.table(columns, [c.split()[0] for c in SCORES.split(", ")])

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)
