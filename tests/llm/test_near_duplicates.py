import random

from ridelens.llm import near_duplicates
from ridelens.llm.near_duplicates import keep_one_per_group, near_duplicate_groups


def _phrases(text):
    words, seen, out = (text or "").lower().split(), {}, set()
    for i in range(max(min(1, len(words)), len(words) - 4)):
        phrase = tuple(words[i : i + 5])
        seen[phrase] = seen.get(phrase, 0) + 1
        out.add((phrase, seen[phrase]))
    return out


def _brute_force(texts):
    """Group number of each text, by comparing all pairs."""
    sets, group = [_phrases(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a == b or (a and b and len(a & b) >= 0.8 * len(a | b)):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def _made_up_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    text = lambda n: [word() for _ in range(n)]
    shared = text(60)
    texts = []
    for _ in range(12):  # originals, copies with a few edits, and copies of those
        base = text(rng.randrange(60, 400))
        texts.append(base)
        for _ in range(rng.randrange(5)):
            copy = list(base)
            for _ in range(len(base) // 100 + 1):
                copy[rng.randrange(len(copy))] = word()
            texts.append(copy)
        texts.append(shared + text(100))
    hub = text(300)
    texts += [[*hub[:k], word(), *hub[k:]] for k in range(0, 300, 4)] + [hub]
    texts += [text(1), ["a", "b"], ["a", "b"], ["x"] * 5000, ["x"] * 4900, ["x"] * 300, [], []]
    return [" ".join(t) for t in texts] + [None]


def test_groups_equal_comparing_all_pairs(spark):
    texts = _made_up_texts()
    ids = [*range(len(texts) - 1), None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id long, text string, label int")
    got = {r.doc_id: r for r in near_duplicate_groups(docs.repartition(5)).collect()}
    assert len(got) == len(texts)
    expected = {}
    for i, g in zip(ids, _brute_force(texts)):
        expected.setdefault(g, []).append(i)
    for members in expected.values():
        first = min(i for i in members if i is not None)
        assert [(got[i].class_id, got[i].class_rows) for i in members] == [(first, len(members))] * len(members)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(
        min(i for i in m if i is not None) for m in expected.values()
    )


def _assert_groups_equal_brute_force(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first = {}
    for i, g in enumerate(_brute_force(texts)):
        first.setdefault(g, []).append(i)
    expected = {i: members[0] for members in first.values() for i in members}
    assert {r.doc_id: r.class_id for r in near_duplicate_groups(docs.repartition(5)).collect()} == expected
    return len(first)


def test_families_of_one_template_that_only_two_texts_link(spark):
    rng = random.Random(5)
    text = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)]
    texts = []
    for _ in range(3):
        template = text(442)
        for _ in range(2):  # 76% alike across families, 79% for the last text, and 82% between the last texts of both
            own = text(69)
            texts += [template + own + text(1) for _ in range(130)]
            texts.append(template + own[:14] + text(34))
    assert _assert_groups_equal_brute_force(spark, [" ".join(t) for t in texts]) == 3


def test_short_texts(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    line = [word() for _ in range(12)]
    texts = []
    for n in [*range(5, 100)] * 2:
        base = [word() for _ in range(n)]
        if n % 3 == 0:  # a line that many short texts share
            base = line + base
        more = (len(base) - 4) // 4  # as many words more as a near duplicate can have
        texts += [base, base + [word() for _ in range(more)]]
    assert _assert_groups_equal_brute_force(spark, [" ".join(t) for t in texts]) < len(texts)


def test_odd_rows(spark):
    rows = [(1, "a b c", 1), (1, "a b c", 2), (None, "q r", 3), (None, "q r", 4), (2, "a b c", 5), (1, "other text", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy_key int")
    kept = sorted((str(r.doc_id), r.text) for r in keep_one_per_group(docs).collect())
    assert kept == [("1", "a b c"), ("1", "other text"), ("None", "q r")]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_rows_of_wanted_keys_are_picked_without_a_shuffle(spark, monkeypatch):
    rows = spark.range(20_000).selectExpr("id as key", "id % 7 as value")
    wanted = spark.createDataFrame([(k,) for k in [*range(0, 3000, 3), 0, 3]], "key long")
    for keys, most in ((50_000, 1000), (10, 1400)):
        monkeypatch.setattr(near_duplicates, "BROADCAST_KEYS", keys)
        held = near_duplicates._held_by(rows, "key", wanted)
        assert "hashpartitioning" not in held._jdf.queryExecution().executedPlan().toString()
        found = {r.key for r in held.collect()}
        assert found >= set(range(0, 3000, 3)) and len(found) <= most
