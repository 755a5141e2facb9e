import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ridelens.llm.quality import RULES, cascade_order, rate_quality, run_cascade

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _brute_force(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    phrases = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(phrases), set()
    for i, phrase in enumerate(phrases):
        if often[phrase] > 1:
            covered.update(range(i, i + 8))
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def _made_up_texts():
    rng = random.Random(4)
    word = lambda: rng.choice(["ab", "éß", "x#", "😀", "the", "of", "$$", "a|b", "!"])
    texts = [rng.choice([" ", "\n", "\t\r\n", "\x0b"]).join(word() for _ in range(rng.randrange(90))) for _ in range(60)]
    unique = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    passage = unique(9)
    texts += [None, "", " \n ", "one", unique(8), f"{passage} {passage}", f"{unique(30)} {passage} {unique(9)} {passage}"]
    texts += ["same line here\n" * 9 + " ", "   ", "a " * 5000, unique(30_000), f"{unique(20_000)}\n" * 2]
    return texts


def test_measures_equal_brute_force(spark):
    texts = _made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    rows = {r.doc_id: r for r in rate_quality(docs.repartition(4)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == _brute_force(text), repr((text or "")[:80])


def test_verdict_does_not_depend_on_the_order(spark):
    rows = [(i, t) for i, t in enumerate(_made_up_texts())] + [(None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rejected = lambda rules: sorted(str(r.doc_id) for r in rate_quality(docs, rules=rules).where("rejected_by is not null").collect())
    assert rejected(RULES) == rejected(dict(reversed(RULES.items())))
    assert rate_quality(docs, rules={}).where("rejected_by is null").count() == len(rows)
    assert rate_quality(docs.limit(0)).count() == 0


def test_rules_that_reject_more_for_their_cost_come_first(spark):
    table = spark.range(20_000).withColumn("text", F.repeat(F.lit("ab "), 200))
    slow = "length(regexp_replace(text, '(a|b)+c?', '')) < 0"
    assert cascade_order(table, {"slow": slow, "cheap": "id % 2 = 0"}) == ["cheap", "slow"]


def test_rejected_rows_are_measured_no_further(spark):
    rows = spark.range(10).withColumn("n", F.col("id"))
    costly = F.when(F.col("n") < 5, F.raise_error(F.lit("measured in vain")).cast("long")).otherwise(F.col("n"))
    rated = run_cascade(rows, {"costly": costly}, {"few": "n < 5", "many": "costly > 7"}, ["few", "many"])
    assert [r.rejected_by for r in rated.orderBy("id").collect()] == ["few"] * 5 + [None] * 3 + ["many"] * 2


def test_measures_not_asked_for_change_no_verdict(spark):
    rows = [(i, t) for i, t in enumerate(_made_up_texts())] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bare = rate_quality(docs, measures=(), order=list(RULES))
    assert bare.columns == ["doc_id", "rejected_by"]
    verdicts = lambda rated: sorted((str(r.doc_id), str(r.rejected_by)) for r in rated.collect())
    assert verdicts(bare) == verdicts(rate_quality(docs, order=list(RULES)))
