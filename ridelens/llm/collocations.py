"""Mining phrases whose words keep company more often than chance, by language.

Phrase counts come from suffix trees, cut off at the length of the longest
phrase. The trees are partitioned vertically: a first pass counts the words,
which says how many suffixes start with each. Words are then put into groups
that hold about as many suffixes as fit into a task's memory; a word with too
many for that is split by its second word. Every group builds its subtrees on
its own, and a phrase's count is the total of the leaves below its node. No
branch grows past a pair of words that is too rare, as a count of hashed pairs
has found before.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.bloom import BlockedBloom, build_bloom
from ridelens.llm.tables import written
from ridelens.llm.words import hashed_words, phrase_hashes, phrase_starts

#: Phrases don't reach across these.
BREAKS = re.compile("[.,;:!?\n-\r]")
WORDS = re.compile("[^ \t.,;:!?\n-\r]+")
IN_WORD = np.array([b >= 128 or WORDS.match(chr(b)) is not None for b in range(256)])
#: Words or suffixes are handed on when a task holds this many different ones, and pairs at this number.
HELD = 400_000
HELD_PAIRS = 4_000_000
#: Suffixes that one group of prefixes may hold.
GROUP_SUFFIXES = 1_000_000
#: The phrases of a language are ranked in so many shares before they are ranked together.
RANKING_SHARES = 64


def _lower(text: str) -> str:
    """A-Z in lower case, and no other letters."""
    return text.encode().lower().decode()


def _hand_on(held: dict[str, Counter], names: list[str]) -> Iterator[pa.RecordBatch]:
    for lang, found in held.items():
        if found:
            columns = [pa.array(column, pa.string()) for column in zip(*found, strict=True)]
            counts = pa.array(found.values(), pa.int64())
            yield pa.record_batch([pa.array([lang] * len(counts), pa.string()), *columns, counts], ["lang", *names, "n"])
    held.clear()


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, w0, f): how often each word occurs in the (text, lang) of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                held.setdefault(lang.as_py(), Counter()).update(zip(WORDS.findall(_lower(text.as_py() or ""))))
                if sum(map(len, held.values())) >= HELD:
                    yield from _hand_on(held, ["w0"])
        yield from _hand_on(held, ["w0"])

    return texts.mapInArrow(count, "lang string, w0 string, n long").groupBy("lang", "w0").agg(F.sum("n").alias("f"))


def common_pairs(texts: DataFrame, min_count: int) -> BlockedBloom:
    """A filter of word pairs that lets all pass that are found ``min_count`` times, and few others.

    Pairs are counted by their hash, over all languages and across breaks, which never counts too few.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)]
        for batch in batches:
            for _, words, counts in hashed_words(batch.column(0), IN_WORD, lower=True):
                held.append(phrase_hashes(words, 2)[phrase_starts(counts, 2)[0]])
                if sum(map(len, held)) >= HELD_PAIRS:
                    yield hand_on(held)
                    held.clear()
        yield hand_on(held or [np.zeros(0, np.uint64)])

    def hand_on(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([pa.array(pairs.view(np.int64)), pa.array(counts, pa.int64())], ["pair", "n"])

    pairs = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    common = written(pairs.where(F.col("n") >= min_count).select("pair"), "common-pairs")
    return build_bloom(common, F.col("pair"), common.count())


def count_suffixes(texts: DataFrame, depth: int, common: BlockedBloom) -> DataFrame:
    """(lang, w0, w1, ..., n): up to ``depth`` words from every position on, as far as all pairs may be common.

    Suffixes end with their piece of text. Those of one word are left out. Equal ones are added up within a task only.
    """
    names = [f"w{i}" for i in range(depth)]
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for rows, hashes, _ in hashed_words(batch.column(0), IN_WORD, lower=True):
                joins = iter([*shared.value.may_hold(phrase_hashes(hashes, 2)).tolist(), False])
                for text, lang in zip(batch.column(0)[rows], langs[rows], strict=True):
                    suffixes = held.setdefault(lang, Counter())
                    for piece in BREAKS.split(_lower(text.as_py() or "")):
                        suffixes.update(cut_suffixes([(w, next(joins)) for w in WORDS.findall(piece)]))
                    if sum(map(len, held.values())) >= HELD:
                        yield from _hand_on(held, names)
        yield from _hand_on(held, names)

    def cut_suffixes(piece: list[tuple[str, bool]]) -> Iterator[tuple[str | None, ...]]:
        for i, (word, joined) in enumerate(piece[:-1]):
            if joined:
                suffix = [word]
                for following, joined in piece[i + 1 : i + depth]:
                    suffix.append(following)
                    if not joined:
                        break
                yield (*suffix, *[None] * (depth - len(suffix)))

    schema = ", ".join(["lang string", *[f"{name} string" for name in names], "n long"])
    return texts.mapInArrow(count, schema)


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    group_suffixes: int = GROUP_SUFFIXES,
    text_col: str = "text",
    lang_col: str = "lang",
) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, f) of every phrase found at least ``min_count`` times, and (lang, n): all words of a language.

    Words, phrases of ``max_words`` and all between are counted over whole
    texts, overlaps included. The words of a phrase are joined by spaces.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    totals = written(count_words(texts), "word-counts")
    sizes = written(totals.groupBy("lang").agg(F.sum("f").alias("n")), "language-sizes")
    n_groups = 1 + (sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]) // group_suffixes
    large = written(totals.where(F.col("f") > group_suffixes // 4).select("lang", "w0", F.lit(True).alias("large")), "large-words")
    names = [f"w{i}" for i in range(max_words)]

    def build_subtrees(leaves: pa.Table) -> pa.Table:
        found = []
        for depth in range(2, max_words + 1):
            path = ["lang", *names[:depth]]
            nodes = leaves.filter(pc.is_valid(leaves[names[depth - 1]])).group_by(path).aggregate([("n", "sum")])
            nodes = nodes.filter(pc.greater_equal(nodes["n_sum"], min_count))
            phrase = pc.binary_join_element_wise(*[nodes[name] for name in path[1:]], " ")
            words = pa.array([depth] * len(nodes), pa.int32())
            found.append(pa.table([nodes["lang"], phrase, words, nodes["n_sum"]], ["lang", "phrase", "words", "f"]))
        return pa.concat_tables(found)

    split_by = F.when(F.col("large"), F.col("w1"))
    group = F.pmod(F.xxhash64("lang", "w0", split_by), F.lit(n_groups))
    leaves = (
        count_suffixes(texts, max_words, common_pairs(texts, min_count))
        .join(large, ["lang", "w0"], "left")
        .select(group.alias("subtrees"), "lang", *names, "n")
        .repartition("subtrees")
        .groupBy("subtrees", "lang", *names)
        .agg(F.sum("n").alias("n"))
    )
    phrases = leaves.groupBy("subtrees").applyInArrow(build_subtrees, "lang string, phrase string, words int, f long")
    words = totals.where(F.col("f") >= min_count).select("lang", F.col("w0").alias("phrase"), F.lit(1).alias("words"), "f")
    return written(words.union(phrases), "phrase-counts"), sizes


def find_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    covered_percent: int = 50,
    top: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase found ``a`` times is cut in two where its parts, found ``l`` and
    ``r`` times, explain it best: ``score`` is the least of 1000000 * a * a / (l *
    r), rounded down. A phrase is left out if a longer one around it is found at
    least ``covered_percent`` as often. Null texts have no words, and the
    language of null is "und". ``n`` counts all words of the language.
    """
    counts, sizes = count_phrases(docs, max_words, min_count, text_col=text_col, lang_col=lang_col)
    found = counts.where("words > 1").withColumnRenamed("f", "a")
    cuts = found.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).selectExpr(
        "*", "substring_index(phrase, ' ', k) as head", "substring_index(phrase, ' ', k - words) as tail"
    )
    part = lambda name, f: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    # Decimals hold products of three counts of up to twelve digits exactly.
    score = F.expr("cast(1000000 as decimal(38, 0)) * a * a div (cast(l as decimal(38, 0)) * r)")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")
    scored = (
        cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
        .groupBy("lang", "phrase", "a").agg(best)
    )
    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),"
        " i -> array_join(slice(split(phrase, ' '), i, size), ' '))))"
    )
    covers = found.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    covers = covers.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(covers, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )
    ranked = kept.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_SHARES)))
    for keys in (["lang", "share"], ["lang"]):  # few rows of a large language are left for its last ranking
        order = Window.partitionBy(*keys).orderBy(F.desc("best.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"
    )
