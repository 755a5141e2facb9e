import itertools
import random
import re

import numpy as np
import pytest

from ridelens.llm import personal_data
from ridelens.llm.personal_data import find_personal_data, made_up_rows, passes_luhn, pattern_spans, sampled_contexts, tagged_spans, train_tagger

CONTEXTS = ["Words of a made-up text, in which the made-up data stands. Größe et façon, niño."]


@pytest.fixture(scope="module")
def weights(spark, small_dir):
    return train_tagger(made_up_rows(sampled_contexts(spark.read.parquet(f"{small_dir}/documents.parquet"))))


def _plain_patterns(text):
    """The patterns as they are usually written; slow on long texts."""
    find = lambda pattern: re.finditer(pattern, text)
    digits = lambda s: re.sub("[^0-9]", "", s)
    out = [("email", *m.span()) for m in find(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")]
    out += [("ip", *m.span()) for m in find(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)") if max(map(int, m.group().split("."))) <= 255]
    out += [("card", *m.span()) for m in find(r"[0-9]([\x20-]?[0-9])+") if passes_luhn(m.group())]
    return out + [("phone", *m.span()) for m in find(r"\+[0-9][\x20().0-9-]+[0-9]") if 9 <= len(digits(m.group())) <= 15]


def test_patterns_equal_their_usual_form():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice(["a", "B9", "@", ".", "-", "1", "25", "0", " ", "+", "(", "é", "4111 1111 1111 1111"]) for _ in range(rng.randrange(30)))
        assert pattern_spans(text) == _plain_patterns(text), text


def test_luhn():
    assert passes_luhn("4111-1111-1111-1111") and not passes_luhn("4111 1111 1111 1112") and not passes_luhn("0")


def test_tagger_finds_held_out_data(weights):
    rows = made_up_rows(CONTEXTS, 600, seed=2)
    found = tagged_spans([text for text, _ in rows], weights)
    right = sum(len(set(a) & set(b)) for a, (_, b) in zip(found, rows))
    assert right > 0.8 * sum(len(b) for _, b in rows) and right > 0.8 * sum(map(len, found))


def test_tagger_finds_lines_written_by_hand(weights):
    lines = [  # all data in them is made up
        ("Write to jane at example dot com for details.", ["jane at example dot com"]),
        ("Mail jane (at) example (dot) com today", ["jane (at) example (dot) com"]),
        ("contact: john.smith[at]mail[dot]org", ["john.smith[at]mail[dot]org"]),
        ("Call 0171/555 0199 after six", ["0171/555 0199"]),
        ("ring (523) 555-1055 now", ["(523) 555-1055"]),
        ("My card is 4111.1111.1111.1111, thanks", ["4111.1111.1111.1111"]),
        ("ISBN 978-3-16-148410-0, first edition", []),
        ("He looked at the dot on the map. Come home.", []),
        ("The years 1914-1918 and 1939-1945 were hard", []),
    ]
    for (line, expected), found in zip(lines, tagged_spans([line for line, _ in lines], weights)):
        assert [line[a:b] for _, a, b in found] == expected


def test_best_tags_equal_enumeration():
    rng = np.random.default_rng(0)
    for _ in range(20):
        scores, moves = rng.normal(0, 1, (4, 3, 5)), rng.normal(0, 1, (5, 5))
        scores[:, :, 0] += rng.uniform(0, 4)
        total = lambda tags, k: sum(scores[t, k, tag] for t, tag in enumerate(tags)) + sum(moves[a, b] for a, b in itertools.pairwise(tags))
        best = [max(itertools.product(range(5), repeat=4), key=lambda tags: total(tags, k)) for k in range(3)]
        assert personal_data._best_tags(scores, moves).T.tolist() == [list(tags) for tags in best]
        some = personal_data._may_hold_spans(scores[:, :, 1:].max(2) - scores[:, :, 0], moves)
        assert all(some[k] or not any(tags) for k, tags in enumerate(best))


def test_quick_scores_equal_those_of_training(weights):
    x = np.random.default_rng(0).integers(0, 90, (40, 30))
    assert np.allclose(personal_data._tag_scores(x, weights), personal_data._emissions(x, weights)[0], atol=1e-4)


def test_contexts_do_not_depend_on_the_order_of_rows(spark):
    docs = spark.createDataFrame([(i if i % 9 else None, f"text {i} " * 50) for i in range(300)] + [(1, None)], "doc_id long, text string")
    some = sampled_contexts(docs.repartition(3), count=20, chars=30)
    assert some == sampled_contexts(docs.orderBy("text"), count=20, chars=30) and len(some) == 20 and {len(t) for t in some} == {30}


def test_spans_of_documents(spark, weights):
    phone = "call (523) 555-1055 now"  # made up, without the "+" that the pattern needs
    texts = [None, "", "x" * 300_000 + " a@b.de", "1" * 200_000, "@" * 50_000, "1.2.3.4 and +1 (523) 555-1055", ("word " * 50 + phone + " ") * 30]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a@b.de", "x")], "doc_id long, text string, spans string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(docs.repartition(3), weights).collect()}
    assert got[0] == got[1] == got[3] == got[4] == [] and got[2] == [("email", 300_001, 300_007, True)] and got[None] == [("email", 0, 6, True)]
    assert [s for s in got[5] if s[3]] == [("ip", 0, 7, True), ("phone", 12, 29, True)]
    assert np.mean([kind == "phone" and not by for kind, *_, by in got[6]]) == 1 and len(got[6]) >= 25
    assert find_personal_data(docs.limit(0), weights).count() == 0
