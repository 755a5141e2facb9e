"""Quality rules for text, applied as a short-circuit cascade.

Each rule is a condition on measures of the text. On a sample, every rule is
timed and its share of rejected documents counted; rules then run in order of
rejections per second, and a document stops at the first one that rejects it:
what only later rules measure isn't measured of it. The order changes the cost,
never which documents stay.
"""

from __future__ import annotations

import re
import time
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words.
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
#: Words in a phrase that counts as repeated when the text has it twice.
PHRASE_WORDS = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words")

#: Conditions under which a document is rejected.
RULES = {
    "too_short": "n_words < 20",
    "symbols": "n_symbols > 0.1 * n_words",
    "exclamations": "n_exclamations > 0.3 * n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "repeated_lines": "n_dup_lines > 0.4 * n_lines",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
}


def _repeated_words(words: str) -> Column:
    """Words that lie in a phrase which occurs twice or more.

    Most texts repeat no phrase, which their distinct phrase hashes tell. For
    the others, hashes are packed with their position into one long and sorted,
    so equal phrases become neighbours; each repeated phrase then covers its
    words up to the next one.
    """
    hashed = f"transform(sequence(1, size(words) - {PHRASE_WORDS - 1}), i -> xxhash64(slice(words, i, {PHRASE_WORDS})))"
    packed = "sort_array(transform(hashes, (x, i) -> shiftleft(x, bits) | (i + 1)))"
    repeated = """
        filter(packed, (x, i) -> coalesce(shiftright(x, bits) = shiftright(get(packed, i - 1), bits), false)
            or coalesce(shiftright(x, bits) = shiftright(get(packed, i + 1), bits), false))"""
    covered = f"""
        aggregate(at, named_struct('words', 0L, 'last', -{PHRASE_WORDS}L),
            (sum, x) -> named_struct('words', sum.words + least({PHRASE_WORDS}L, x - sum.last), 'last', x),
            sum -> sum.words)"""
    # One-element arrays bind a value to a name inside an expression, so that it is computed once.
    return F.expr(
        f"""transform(array({words}), words -> if(size(words) < {PHRASE_WORDS}, 0L,
            transform(array({hashed}), hashes ->
              if(size(array_distinct(hashes)) = size(hashes), 0L,
                transform(array(int(ceil(log2(size(words) + 1)))), bits ->
                  transform(array({packed}), packed ->
                    transform(array(sort_array(transform({repeated}, x -> x & (shiftleft(1L, bits) - 1)))), at ->
                      {covered})[0])[0])[0]))[0]))[0]"""
    )


def text_measures(text: Column) -> dict[str, Column]:
    """Measures of a text by name; null counts as empty.

    Words are runs between white space. ``word_chars`` counts their characters,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in phrases that the text repeats.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return {
        "words": words,
        "lines": lines,
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.concat_ws("", "words")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_exclamations": F.regexp_count(text, F.lit("!")).cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": _repeated_words("words"),
    }


def cascade_order(sample: DataFrame, rules: Mapping[str, str]) -> list[str]:
    """Rule names by rejected rows per second on ``sample``, the best first."""
    rows = sample.count()
    merit = {}
    for name, rule in rules.items():
        seconds = []
        for _ in range(2):
            start = time.perf_counter()
            rejected = sample.agg(F.count_if(F.expr(rule))).first()[0]
            seconds.append(time.perf_counter() - start)
        merit[name] = (rejected + 1) / (rows + 1) / min(seconds)
    return sorted(merit, key=merit.get, reverse=True)


def run_cascade(texts: DataFrame, measures: Mapping[str, Column], rules: Mapping[str, str], order: Sequence[str]) -> DataFrame:
    """Append ``rejected_by``, the first rule in ``order`` that rejects the row, or null if none does.

    A measure that ``texts`` lacks is taken just before the first rule that
    needs it, and only of rows that no earlier rule rejected; elsewhere it is null.
    """
    rated = texts.withColumn("rejected_by", F.lit(None).cast("string"))
    for name in order:
        used = set(re.findall(r"\w+", rules[name])) - set(rated.columns)
        still_in = F.col("rejected_by").isNull()
        rated = rated.withColumns({m: F.when(still_in, measures[m]) for m in measures if m in used})
        verdict = F.when(still_in, F.when(F.expr(rules[name]), F.lit(name))).otherwise(F.col("rejected_by"))
        rated = rated.withColumn("rejected_by", verdict)
    return rated


def rate_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Mapping[str, str] = RULES,
    sample_rows: int = 500,
    measures: Sequence[str] = MEASURES,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """One row per document row: its id, the ``measures`` asked for, and ``rejected_by`` (null for documents that stay).

    The first ``sample_rows`` documents set the order of the rules, unless
    ``order`` does. Measures not asked for are only taken of documents that no
    earlier rule rejected. Null and empty texts have no words and are too short;
    an empty table gives no rows. Write the result before filtering it by
    ``rejected_by``, as Spark would repeat the measures inside the filter.
    """
    known = text_measures(F.col("text"))
    arrays = {name: known.pop(name) for name in ("words", "lines")}
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumns(arrays)
    if order is None:
        order = cascade_order(texts.select(*[m.alias(name) for name, m in known.items()]).limit(sample_rows), rules)
    asked = texts.withColumns({name: known[name] for name in measures}) if measures else texts
    return run_cascade(asked, known, rules, order).select("doc_id", *measures, "rejected_by")
