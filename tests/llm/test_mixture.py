import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ridelens.llm.mixture import deal_draws, mix_sources, mixed_documents


def _expected_targets(sizes):
    """Share by weight; fix what exceeds three times its size and share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        level = (total - sum(fixed.values())) / max(1, sum(weight[s] for s in free))
        above = [s for s in free if level * weight[s] > 3 * sizes[s]]
        if not above:
            return fixed | {s: level * weight[s] for s in free}
        fixed |= {s: 3 * sizes[s] for s in above}


def _made_up_docs():
    rng = random.Random(2)
    sources = ["a", "B", "é", "z", "", None, "tiny", "none"]
    rows = [(i, "w " * rng.randrange(1, 80), rng.choice(sources[:5] + ["a"] * 6)) for i in range(400)]
    rows += [(1000, None, "none"), (1001, "", "none"), (1002, "one two", "tiny"), (None, "x y z " * 30, None)]
    return rows + [rows[3], rows[3], (None, None, None)]


def test_targets_are_met_exactly(spark):
    rows = _made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    options = dict(block_words=300, shard_words=1500)
    out = mix_sources(docs.repartition(4), **options).collect()
    assert len(out) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in out:
        assert r.size == len((r.document.text or "").split())
        assert 0 <= r.taken <= 3 * r.size and r.taken == sum(c.words for c in r.copies)
        sizes[r.document.source] += r.size
        taken[r.document.source] += r.taken
        target[r.document.source] = r.target
    assert target == pytest.approx(_expected_targets(sizes))
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 3
    again = mix_sources(docs.repartition(2), **options).collect()
    assert sorted(map(str, again)) == sorted(map(str, out))
    shards = Counter(c.shard for r in out for c in r.copies)
    assert len(shards) >= 8
    mixed = mixed_documents(docs, **options)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect())[1002] == 3


def test_draws_are_dealt_hypergeometrically(spark):
    quotas = spark.createDataFrame([(0, 600), (1, 300), (2, 0)], "source_no int, draws long")
    firsts = []
    for seed in range(12):
        rows = deal_draws(quotas, 2, seed).collect()
        totals, shards = Counter(), Counter()
        for r in rows:
            totals[r.source_no] += r.draws
            shards[r.shard] += r.draws
        assert totals == Counter({0: 600, 1: 300}) and set(shards.values()) == {225}
        firsts.append(next(r.draws for r in rows if (r.shard, r.source_no) == (0, 0)))
    mean = sum(firsts) / len(firsts)
    assert 140 < mean < 160 and 2 < (sum((x - mean) ** 2 for x in firsts) / len(firsts)) ** 0.5 < 12


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs).count() == 0 and mixed_documents(docs).count() == 0
