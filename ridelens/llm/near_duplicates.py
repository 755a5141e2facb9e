"""Group near-duplicate documents with order-sensitive MinHash and alignment.

A document is the sequence of its five-word phrases, each labelled with how
often it has occurred before, so that repeats stay apart. One sketch takes the
``picks`` smallest phrases under one random order and keeps them in text order;
two texts share it when they have the same picks in the same order, which makes
it sensitive to edits and moved passages. Documents that share a sketch are
candidates, and an alignment of their phrases within a band decides.

Short texts, and texts of which very many share a sketch, are candidates when
they share one of their rarest phrases instead. That loses no pair: of two sets
sorted in the same way, with at least 80% in common, the first 20% and one more
always meet.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.bloom import build_bloom
from ridelens.llm.tables import by_small_batches, written
from ridelens.llm.words import hashed_words, mix, phrase_hashes

#: Two texts are near duplicates when this share of their phrases is common, in order.
SIMILARITY = 0.8
SHINGLE_WORDS = 5

COLUMNS = ("doc_id", "class_id", "class_rows", "copy_key", "group_key")

#: In sets with more texts left than this, texts are compared by their rarest phrases.
CROWD = 32
#: So are texts with at most so many phrases, as too few sketches of such texts agree.
SHORT = 72
#: Texts in which phrases are counted to tell rare from common ones, and common phrases kept. Only speed depends on these.
COUNTED_TEXTS, COMMON_PHRASES = 20_000, 500_000

#: Keys that every task may hold in full.
BROADCAST_KEYS = 50_000

_SCATTER = np.uint64(0xFF51AFD7ED558CCD)


def _phrases(words: np.ndarray) -> np.ndarray:
    """Occurrence-labelled phrases of one text; a text of fewer words is one phrase, an empty text none."""
    if not len(words):
        return np.zeros(0, np.uint64)
    phrases = phrase_hashes(words, min(SHINGLE_WORDS, len(words)))
    order = np.argsort(phrases, kind="stable")
    ranked = phrases[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if new.all():
        return phrases
    at = np.arange(len(ranked))
    seen = np.empty(len(ranked), np.uint64)
    seen[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(seen > 0, mix(phrases + seen), phrases)


def _sketches(phrases: np.ndarray, seeds: np.ndarray, picks: int) -> np.ndarray:
    """One hash per seed: the smallest phrases under that seed's order, in text order."""
    n, few = len(phrases), min(picks, len(phrases))
    if not n:
        return np.zeros(0, np.int64)
    orders = np.arange(len(seeds))

    def below(limit: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = []
        step = (1 << 20) // len(seeds) + 1
        for start in range(0, n, step):
            ranks = (phrases[start : start + step] ^ seeds[:, None]) * _SCATTER
            order, at = np.nonzero(ranks <= limit)
            parts.append((order, at + start, ranks[order, at]))
        return tuple(np.concatenate(x) for x in zip(*parts))

    # Among n random ranks about 8 * few lie below this limit; the rare order with too few looks at all.
    share = 8 * few / n
    order, at, ranks = below(np.uint64(int(share * 2**64) if share < 1 else 2**64 - 1))
    if np.bincount(order, minlength=len(seeds)).min() < few:
        order, at, ranks = below(np.uint64(2**64 - 1))
    by_rank = np.lexsort((ranks, order))
    first = np.searchsorted(order[by_rank], orders)
    chosen = phrases[np.sort(at[by_rank[first[:, None] + np.arange(few)]], axis=1)]
    sketch = np.zeros(len(seeds), np.uint64)
    for k in range(few):
        sketch = mix(sketch + chosen[:, k])
    return mix(sketch + orders.astype(np.uint64)).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Common phrases in order over all phrases of both, aligned within the band that ``SIMILARITY`` leaves.

    Texts below ``SIMILARITY`` in any order are not aligned, and get what they have in common.

    Labelled phrases are unique within a text (but for rare equal hashes, of
    which one counts), so the alignment is the longest increasing run of
    matched positions.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return 0.0
    both = np.concatenate([a, b])
    both.sort()
    most = np.count_nonzero(both[1:] == both[:-1])
    if most < SIMILARITY * (len(a) + len(b) - most):  # whatever the order
        return most / (len(a) + len(b) - most)
    _, at_a, at_b = np.intersect1d(a, b, return_indices=True)
    band = max(len(a), len(b)) - SIMILARITY * max(len(a), len(b))
    near = np.abs(at_a - at_b) <= band
    at_b = at_b[near][np.argsort(at_a[near])]
    common = len(at_b)
    if common >= SIMILARITY * (len(a) + len(b) - common) and (np.diff(at_b) < 0).any():
        tails: list[int] = []
        for x in at_b.tolist():
            k = bisect_left(tails, x)
            tails[k : k + 1] = [x]
        common = len(tails)
    return common / (len(a) + len(b) - common)


def _texts(batch_texts: pa.Array) -> Iterator[np.ndarray]:
    """The labelled phrases of each text of a batch."""
    for _, words, counts in hashed_words(batch_texts, lower=True):
        ends = np.cumsum(counts)
        for begin, end in zip((ends - counts).tolist(), ends.tolist()):
            yield _phrases(words[begin:end])


def _seeds(sketches: int) -> np.ndarray:
    return mix(np.arange(1, sketches + 1, dtype=np.uint64))


def _sketch_arrays(texts: Iterator[np.ndarray], seeds: np.ndarray, picks: int) -> list[pa.Array]:
    """Number of phrases and sketches of each text."""
    found, sizes = [np.zeros(0, np.int64)], []
    for phrases in texts:
        found.append(_sketches(phrases, seeds, picks))
        sizes.append(len(phrases))
    ends = np.cumsum([len(x) for x in found]).astype(np.int32)
    return [pa.array(sizes, pa.int32()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))]


def _sketched(rows: DataFrame, sketches: int, picks: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = _sketch_arrays(_texts(batch.column(2)), _seeds(sketches), picks)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *arrays], ["doc_id", "copy_key", "size", "sketches"])

    return by_small_batches(rows).mapInArrow(sketch, "doc_id long, copy_key binary, size int, sketches array<long>")


def _common_phrases(phrases: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that many texts hold, sorted, and how many of the counted texts hold each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(x.as_py(), np.int32) for x in batch.column(0)]
            found, texts = np.unique(np.concatenate([np.zeros(0, np.int32), *held]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(texts)], ["phrase", "texts"])

    parts = phrases.count() // COUNTED_TEXTS + 1
    some = phrases.where(F.pmod(F.xxhash64("copy_key"), F.lit(parts)) == 0).select("phrases")
    counts = by_small_batches(some).mapInArrow(count, "phrase int, texts long").groupBy("phrase").agg(F.sum("texts").alias("texts"))
    common = counts.where("texts > 4").orderBy(F.desc("texts"), "phrase").limit(COMMON_PHRASES).toArrow()
    found, texts = (common.column(k).to_numpy() for k in range(2))
    order = np.argsort(found)
    return found[order], texts[order]


def _rarest(phrases: np.ndarray, common: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """So many of a text's phrases, rarest first, that each near duplicate has one of them among its own."""
    held = np.zeros(len(phrases), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, phrases), len(common) - 1)
        held = np.where(common[at] == phrases, texts[at], 0)
    needed = int(np.ceil(SIMILARITY * len(phrases) - 1e-6))
    return phrases[np.lexsort((phrases, held))[: len(phrases) - needed + 1]]


def _with_rarest_phrases(phrases: DataFrame) -> DataFrame:
    """One row per text and each of its rarest phrases, with the phrase's place among them."""
    shared = phrases.sparkSession.sparkContext.broadcast(_common_phrases(phrases))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(x.as_py(), np.int32) for x in batch.column(1)]
            rarest = [np.zeros(0, np.int32), *(_rarest(t, *shared.value) for t in texts)]
            ends = pa.array(np.cumsum([len(x) for x in rarest]).astype(np.int32))
            sizes = pa.array([len(t) for t in texts], pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rarest)))
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, lists], ["a", "size", "rarest"])

    picked = by_small_batches(phrases).mapInArrow(pick, "a binary, size int, rarest array<int>")
    return picked.select("a", "size", F.posexplode("rarest").alias("place", "phrase"))


def _pairs_across_groups(phrases: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs of texts in different groups that can be near duplicates by their rarest phrases."""
    label = F.coalesce("label", "a").alias("label")
    picked = _with_rarest_phrases(phrases).join(groups.withColumnRenamed("key", "a"), "a", "left")
    picked = written(picked.select("a", "size", "place", "phrase", label), "rarest")
    per_group = picked.groupBy("phrase", "label").agg(F.count("*").alias("texts"))
    sets = per_group.groupBy("phrase").agg(
        F.sum("texts").alias("texts"), F.count("*").alias("groups"), F.max(F.struct("texts", "label")).alias("largest")
    )
    # Large sets are dealt out in blocks; texts of a set's largest group are not compared with each other.
    sets = sets.where("groups > 1").selectExpr("phrase", "largest.label as largest", "int(texts div 256) + 1 as blocks")
    mixed = written(picked.join(sets, "phrase"), "mixed")
    left = mixed.where("label <> largest").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).alias("x")
    right = mixed.withColumn("block", F.expr("int(pmod(xxhash64(a), blocks))")).alias("y")
    # What two texts can have in common from the first phrase on that both hold.
    enough = f"least(x.size - x.place, y.size - y.place) >= {SIMILARITY / (1 + SIMILARITY)} * (x.size + y.size) - 1e-6"
    once = "x.label <> y.label and (y.label = y.largest or x.a < y.a)"
    pairs = left.join(right, F.expr(f"x.phrase = y.phrase and x.block = y.block and {once} and {enough}"))
    return pairs.select(F.col("x.a").alias("a"), F.col("y.a").alias("b")).distinct()


def _held_by(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` is among those of ``wanted``, picked where they lie, so that a later join shuffles no more.

    Up to ``BROADCAST_KEYS`` keys are sent to all tasks; of more, a filter that lets a few other rows pass.
    """
    n = wanted.count()
    if n <= BROADCAST_KEYS:
        return rows.join(F.broadcast(wanted.select(key)), key, "left_semi")
    shared = rows.sparkSession.sparkContext.broadcast(build_bloom(wanted, F.xxhash64(key), n))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = shared.value.may_hold(batch.column(batch.num_columns - 1).to_numpy())
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(held))

    return by_small_batches(rows.select("*", F.xxhash64(key))).mapInArrow(pick, rows.schema)


def _shared(texts: DataFrame) -> DataFrame:
    """One row per text and sketch that it shares with other texts, and with how many."""
    picked = written(texts.withColumn("sketch", F.explode("sketches")).drop("sketches"), "picked")
    sets = written(picked.groupBy("sketch").agg(F.count("*").alias("texts")).where("texts > 1"), "sets")
    return written(_held_by(picked, "sketch", sets).join(sets, "sketch"), "shared")


def _with_sets(members: DataFrame) -> DataFrame:
    """``members`` with all the sets in which each text occurs there."""
    return members.join(members.groupBy("a").agg(F.collect_list("sketch").alias("sets")), "a")


def _phrase_table(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each candidate's labelled phrases in order, cut to 32 bits as only two texts at a time are compared.

    A filter of the candidates picks their texts where they lie, so no text is
    shuffled. It may let a few others pass, which no pair will name.
    """
    wanted = build_bloom(candidates, F.xxhash64("copy_key", "first_id"), candidates.count())
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(shared.value.may_hold(batch.column(2).to_numpy())))
            packed = pa.array([p.astype(np.uint32).tobytes() for p in _texts(batch.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["copy_key", "phrases"])

    hashed = rows.select("copy_key", "text", F.xxhash64("copy_key", "doc_id"))
    found = by_small_batches(hashed).mapInArrow(phrases, "copy_key binary, phrases binary")
    return found.dropDuplicates(["copy_key"])


def _verified(pairs: DataFrame, phrases: DataFrame) -> DataFrame:
    """The pairs whose texts align well enough."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unpack = lambda x: np.frombuffer(x.as_py(), np.uint32)
            similar = [
                aligned_similarity(unpack(a), unpack(b)) >= SIMILARITY for a, b in zip(batch.column(2), batch.column(3))
            ]
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    pairs = written(pairs, "pairs")
    # Only the phrases of texts in pairs are shuffled, and many texts are compared with few centres.
    first, second = (
        _held_by(phrases.select(F.col("copy_key").alias(k), F.col("phrases").alias(f"phrases_{k}")), k, pairs) for k in "ab"
    )
    verified = (
        pairs.join(first, "a")
        .join(second, "b")
        .select("a", "b", "phrases_a", "phrases_b")
        .mapInArrow(align, "a binary, b binary")
    )
    return written(verified, "verified")


def _components(links: DataFrame) -> DataFrame:
    """Smallest key that each linked key can reach, as (key, label)."""
    both = written(links.union(links.select("b", "a")).toDF("key", "other").distinct(), "links")
    labels = written(both.groupBy("key").agg(F.least("key", F.min("other")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("key").alias("other"), "label"), "other").select("key", "label")
        lowest = near.union(labels).groupBy("key").agg(F.min("label").alias("lower"))
        jump = labels.select(F.col("key").alias("lower"), F.col("label").alias("further"))
        step = lowest.join(jump, "lower").join(labels, "key")
        step = written(step.select("key", F.least("lower", "further").alias("label"), F.col("label").alias("was")), "labels")
        labels = step.select("key", "label")
        if step.where("label <> was").isEmpty():
            return labels


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sketches: int = 32, picks: int = 6
) -> DataFrame:
    """One row per document row with its group, in the columns ``COLUMNS``.

    Documents are in one group when a chain of near duplicates links them:
    texts whose five-word phrases (A-Z folded, words split at white space) are
    at least 80% common, in order. ``class_id`` is the smallest id in the group,
    ``class_rows`` its number of rows, ``copy_key`` a digest of the text and
    ``group_key`` the smallest such digest in the group.

    Equal texts are one text from the start, however many copies there are.
    Null counts as empty; texts without words are only grouped with equal ones.
    Null ids are kept, and a group in which all ids are null has a null class.

    In each set of texts that share a sketch, all are compared with the one that
    shares sketches with the most texts, since edited copies meet at their
    original. Texts that stay apart from it are then compared with all of the
    set. Where these are many, as they share long passages, and for short texts,
    all texts in different groups that share one of their rarest phrases are
    compared, which misses no pair. Two longer texts at the threshold share eight
    of the sketches on average, and none with a probability below 0.0001.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.md5(text)).alias("copy_key"), text.alias("text")
    )
    sketched = written(_sketched(rows, sketches, picks), "sketches")
    texts = sketched.groupBy("copy_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("sketches").alias("sketches")
    )
    shared = _shared(texts)
    # A near duplicate of a short text can be longer by a quarter.
    short = texts.where(F.col("size").between(1, int(SHORT / SIMILARITY))).select("doc_id", "copy_key", F.lit(0).alias("texts"))
    candidates = shared.select("doc_id", "copy_key", "texts").union(short).groupBy("doc_id", "copy_key")
    candidates = candidates.agg(F.sum("texts").alias("rank")).withColumnRenamed("doc_id", "first_id")
    candidates = written(candidates, "candidates")
    phrases = written(_phrase_table(rows, candidates), "phrases")

    ranks = candidates.select(F.col("copy_key").alias("a"), "rank")
    members = written(shared.select("sketch", F.col("copy_key").alias("a"), "size").join(ranks, "a"), "members")
    # One comparison settles most copies: that with the foremost centre of all their sets.
    centres = members.groupBy("sketch").agg(F.max(F.struct("rank", "a")).alias("centre"))
    foremost = members.join(centres, "sketch").groupBy("a").agg(F.max("centre").alias("centre"))
    links = _verified(foremost.select("a", F.col("centre.a").alias("b")).where("a <> b"), phrases)
    groups = _components(links)

    def compared(members: DataFrame, centres: DataFrame, first_set: Column) -> None:
        """Link the texts of each set with those of its centres that are near duplicates."""
        labels = groups.withColumnRenamed("key", "a")
        named = {"a": "b", "size": "size_b", "label": "label_b", "sets": "sets_b"}
        centres = written(centres.join(labels, "a", "left").withColumnsRenamed(named).drop("rank"), "centres")
        others = members.join(labels, "a", "left")
        apart = (others.a != centres.b) & ~F.coalesce(others.label == centres.label_b, F.lit(False))
        alike = F.least("size", "size_b") >= SIMILARITY * F.greatest("size", "size_b")
        pairs = others.join(centres, (others.sketch == centres.sketch) & apart & alike & first_set).select("a", "b")
        linked(_verified(pairs.distinct(), phrases))

    def linked(found: DataFrame) -> None:
        nonlocal links, groups
        if not found.isEmpty():
            links = links.union(found)
            groups = _components(links)

    firsts = centres.select("sketch", "centre.a")
    compared(members, members.join(firsts, ["sketch", "a"], "left_semi"), F.lit(True))
    labels = groups.withColumnRenamed("key", "a")
    settled = firsts.join(labels, "a").select("sketch", "label")
    waiting = members.join(labels, "a", "left").join(settled, ["sketch", "label"], "left_anti")
    waiting = written(waiting.join(firsts, ["sketch", "a"], "left_anti").select(*members.columns), "waiting")
    crowded = written(waiting.groupBy("sketch").count().where(F.col("count") > CROWD).select("sketch"), "crowded")
    few = written(waiting.join(crowded, "sketch", "left_anti"), "few")
    near = written(members.join(few.select("sketch").distinct(), "sketch", "left_semi"), "near")
    # Two texts can meet in many sets, and are paired in one of them.
    first_set = F.array_min(F.array_intersect("sets", "sets_b")) == near.sketch
    compared(_with_sets(near), _with_sets(few), first_set)
    close = members.join(crowded, "sketch", "left_semi").select(F.col("a").alias("copy_key")).union(short.select("copy_key"))
    close = written(_held_by(phrases, "copy_key", written(close.distinct(), "wanted")), "close")
    linked(_verified(_pairs_across_groups(close, groups), close))
    ids = sketched.groupBy("copy_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    ids = ids.join(groups.withColumnRenamed("key", "copy_key"), "copy_key", "left")
    ids = written(ids.withColumn("label", F.coalesce("label", "copy_key")), "texts")
    classes = ids.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_rows"))
    named = ids.join(classes, "label").withColumnRenamed("label", "group_key")
    return sketched.select("doc_id", "copy_key").join(named.drop("doc_id", "copies"), "copy_key").select(*COLUMNS)


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their near duplicates; all columns stay.

    Of each group the row with the smallest id stays, null ids last, and the
    smallest text digest among equal ids. Rows equal in id and text count as one.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    texts = groups.groupBy("group_key", "doc_id", "copy_key").agg(F.count("*").alias("rows"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "copy_key")
    texts = written(texts.withColumn("order", order), "texts")
    first = texts.groupBy("group_key").agg(F.min("order").alias("first"))
    marked = written(texts.join(first, "group_key").withColumn("stays", F.expr("order <=> first")), "marked")
    key = F.unhex(F.md5(F.coalesce(docs[text_col].cast("string"), F.lit(""))))

    def same(some: DataFrame):
        return (key == some.copy_key) & docs[id_col].cast("long").eqNullSafe(some.doc_id)

    dropped = marked.where("not stays").select("doc_id", "copy_key")
    repeated = marked.where("stays and rows > 1").select("doc_id", "copy_key")
    if repeated.isEmpty():
        return docs.join(dropped, same(dropped), "left_anti")
    once = docs.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, text_col])
    others = dropped.union(repeated)
    return docs.join(others, same(others), "left_anti").union(once)
