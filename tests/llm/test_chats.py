import random

import pytest
from pyspark.sql import functions as F

from ridelens.llm.chats import dialogue_messages, escape, format_replies, learnt_text, parse_turns, reply_branches, unescape

#: Made-up texts full of the template's own marks.
PIECES = ["<", "[", "\\", "<s>", "</s>", "<<SYS>>", "[INST]", "[/INST]", "[TURN]", "[:]", "<\\s>", "é\n", "ok", "/s>", "$1", "😀"]


def _odd_texts(n):
    rng = random.Random(7)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randrange(9))) for _ in range(n)]


def test_escaping_is_reversible(spark):
    table = spark.createDataFrame([(t,) for t in _odd_texts(3000)], "text string").withColumn("safe", escape(F.col("text")))
    marks = r"</?s>|<</?SYS>>|\[/?INST\]|\[/?TURN\]|\[:\]"
    assert table.where(F.col("safe").rlike(marks) | (unescape(F.col("safe")) != F.col("text"))).count() == 0


def test_conversations_come_back_whole(spark):
    rng = random.Random(8)
    texts = iter(_odd_texts(2000))
    rows = []
    for conversation in [*range(60), None]:
        for turn in range(rng.randrange(1, 12)):
            rows.append((conversation, turn, rng.choice(["system", "user", "assistant", "to[:]ol", None]), next(texts)))
    rows += [(100, 0, "user", None), (100, 1, "assistant", ""), (101, 5, "user", "twice"), (101, 5, "user", "twice"), (102, None, "user", "x")]
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    messages = dialogue_messages(docs.repartition(3))
    out = format_replies(messages).join(messages.select(F.col("id").alias("branch"), "conversation"), "branch")
    out = out.withColumns({"turns": parse_turns(F.col("text")), "learnt": learnt_text(F.col("text"), F.col("loss_spans"))})
    expected = {}
    for conversation, turn, role, text in sorted(rows, key=lambda r: (str(r[0]), r[1] is None, r[1] or 0, r[2] or "", r[3] or "")):
        expected.setdefault(conversation, []).append((role or "", text or ""))
    got = {r.conversation: r for r in out.collect()}
    assert set(got) == set(expected)
    for conversation, turns in expected.items():
        assert [tuple(t) for t in got[conversation].turns] == turns
        assert got[conversation].learnt == "".join(text for role, text in turns if role == "assistant")


@pytest.mark.parametrize("branches", [1, 2, 100])
def test_best_branches_of_random_trees(spark, branches):
    rng = random.Random(9)
    parent = {i: rng.choice([None, *range(i), *range(i)]) if i else None for i in range(120)}
    parent |= {200: 999, 300: 301, 301: 300} | {i: i - 1 for i in range(401, 470)} | {400: None}
    score = {i: rng.choice([None, 0.0, 1.0, 2.0]) for i in parent}
    table = spark.createDataFrame([(i, parent[i], score[i]) for i in parent], "id long, parent long, score double")
    trees = {}
    for i in set(parent) - set(parent.values()):
        path = [i]
        while parent.get(path[-1]) in parent:
            path.append(parent[path[-1]])
        trees.setdefault(path[-1], []).append((-sum(score[x] or 0 for x in path) / len(path), i, path))
    expected = {(i, depth, x) for ends in trees.values() for _, i, path in sorted(ends)[:branches] for depth, x in enumerate(path)}
    got = [tuple(r) for r in reply_branches(table, branches).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_no_messages(spark):
    docs = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert format_replies(dialogue_messages(docs)).count() == 0
