"""Grouping spelling variants of words: rare forms next to a far commoner word.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Seen as multisets, their letters then differ in two places at most. Each
distinct letter of a word (the first "a", the second "a", ...) falls into one of
a few parts; of two near words all parts but two agree, whichever they are. So a
word gets one signature for each choice of parts left out, and near words meet in
an equi-join of signatures. Near words also agree in their first or in their
last half, which is part of the signature and keeps anagrams apart. Every pair
that meets is then verified.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.tables import written

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Different letters may fall into this many parts, two of which a signature leaves out.
PARTS = 4
#: Words are handed on when a task holds this many different ones.
HELD_WORDS = 300_000


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) for every run of letters in the whole texts, A-Z in lower case, null counting as empty.

    Words of fewer letters or fewer occurrences overall are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    held.update(LETTERS.findall(text.as_py().encode().lower().decode()))
                if len(held) >= HELD_WORDS:
                    yield hand_on(held)
                    held.clear()
        yield hand_on(held)

    def hand_on(held: Counter) -> pa.RecordBatch:
        kept = [(w, n) for w, n in held.items() if len(w) >= min_letters]
        return pa.record_batch([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    partial = docs.select(text_col).mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def signatures(word: str) -> list[tuple[str, bool]]:
    """The signatures of a word, each with whether it is also one of the shorter (or equally long) word of a pair."""
    seen: Counter = Counter()
    parts = []
    for letter in word:
        seen[letter] += 1
        parts.append((letter, zlib.crc32(f"{letter}{seen[letter]}".encode()) % PARTS))
    parts.sort()
    kept = ["".join(c for c, p in parts if p not in out) for out in combinations(range(PARTS), 2)]
    found = []
    for length in (len(word), len(word) - 1):
        first, last = word[: length // 2], word[len(word) - (length - length // 2) :]
        for half in (f"{length}<{first}", f"{length}>{last}"):
            found += [(f"{half} {i} {letters}", length == len(word)) for i, letters in enumerate(kept)]
    return found


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every word of (word, n) and every word near it. Words are distinct."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = [signatures(w) for w in batch.column(0).to_pylist()]
            lengths = pa.array([len(s) for s in signed], pa.int32()).to_numpy()
            rows = pa.array(range(len(signed)), pa.int32()).to_numpy().repeat(lengths)
            flat = [s for some in signed for s in some]
            columns = [pa.array([s for s, _ in flat], pa.string()), pa.array([own for _, own in flat], pa.bool_())]
            yield pa.record_batch([*columns, *(c.take(pa.array(rows)) for c in batch.columns)], ["signature", "own", "word", "n"])

    signed = words.select("word", "n").mapInArrow(sign, "signature string, own boolean, word string, n long")
    signed = written(signed.withColumn("signature", F.xxhash64("signature")), "word-signatures")
    others = signed.select("signature", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = signed.where("own").join(others, "signature").where("levenshtein(word, near, 1) = 1")
    names = ["word", "n", "near", "near_n"]
    turned = F.struct(*[F.col(c).alias(name) for c, name in zip(names[2:] + names[:2], names, strict=True)])
    return met.select(F.explode(F.array(F.struct(*names), turned)).alias("pair")).select("pair.*").distinct()


def spelling_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The commoner form and the root of every word: (word, form, root, n, n_near, form_n).

    ``words`` holds distinct (word, n). The ``form`` of a word is the most
    frequent word near it (of equally frequent ones the first in code-point
    order), if that occurs at least ``ratio`` times as often; else null. The
    ``root`` is reached by following forms; a word without a form is its own.
    ``n_near`` counts all near words.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms lead to ever commoner words")
    words = written(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    common = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best"))
    nearest = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    nearest = written(nearest.select("word", "n_near", common.alias("best")), "nearest-words")
    forms = nearest.where("best is not null").select("word", F.col("best.form").alias("root"))
    roots = _follow(written(forms, "forms"))
    return words.join(nearest, "word", "left").join(roots, "word", "left").select(
        "word",
        F.col("best.form").alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        (-F.col("best.less")).alias("form_n"),
    )


def _follow(links: DataFrame) -> DataFrame:
    """Each word's last word along the links; every round doubles how far they reach."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = written(links.join(further, "root", "left"), "roots")
        if longer.where("next is not null").isEmpty():
            return links
        links = longer.select("word", F.coalesce("next", "root").alias("root"))
