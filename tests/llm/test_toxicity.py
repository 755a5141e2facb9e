import random

import numpy as np

from ridelens.llm import toxicity
from ridelens.llm.toxicity import labelled_sample, score_toxicity, train_toxicity

#: Made-up words that stand for insults.
BAD = ["grumbok", "vilpest", "sneerag", "hatzig"]


def _made_up_texts(n, seed):
    rng = random.Random(seed)
    syllables = ["an", "the", "ou", "re", "tion", "st", "er", "ly", "ing", "wh", "ä", "of"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randrange(1, 5)))
    rows = []
    for i in range(n):
        toxic = i % 3 == 0
        words = [rng.choice(BAD) if toxic and rng.random() < 0.05 else word() for _ in range(rng.randrange(60, 300))]
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    train = _made_up_texts(400, 1)
    model = train_toxicity([t for _, t, _ in train], [y for *_, y in train])
    rows = _made_up_texts(300, 2)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity long").repartition(3)
    got = {r.doc_id: r.toxicity for r in score_toxicity(docs, model).collect()}
    assert np.mean([(got[i] >= 0.5) == y for i, _, y in rows]) > 0.95


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string"
    docs = spark.createDataFrame([(1, None, None), (None, "", "a"), (1, "x " * 300_000, "b"), (2, "y" * 500_000, "c")], schema)
    for labels in ([], [0], [1, 1], [0, 1, 0]):
        scored = score_toxicity(docs, train_toxicity(["some text here"] * len(labels), labels))
        assert scored.columns == [*docs.columns, "toxicity"]
        assert all(0 <= r.toxicity <= 1 for r in scored.collect())
    assert score_toxicity(docs.limit(0), train_toxicity([], [])).count() == 0


def test_only_the_gains_of_the_last_model_are_kept():
    for seed in range(3):
        rows = _made_up_texts(30, seed)
        train_toxicity([t for _, t, _ in rows], [y for *_, y in rows])
    assert toxicity._compressors.cache_info().currsize == 1


def test_labelled_sample(spark):
    docs = spark.createDataFrame([(i, str(i)) for i in range(50)] + [(3, "3"), (None, "n")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(3, 1), (None, 1), (4, None)], "doc_id long, toxic int")
    texts, toxic = labelled_sample(docs, labels, rows_per_label=100)
    assert sorted(map(int, texts)) == list(range(50)) and all(int(t) % 2 == y for t, y in zip(texts, toxic))
    assert len(labelled_sample(docs, labels, rows_per_label=5)[0]) <= 10
    assert labelled_sample(docs, labels.limit(0)) == ([], [])
