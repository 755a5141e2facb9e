import math
import random
from collections import Counter, defaultdict

import pytest

from ridelens.llm.language_model import DISCOUNTED, discounts, score_text


def _made_up_docs():
    rng = random.Random(3)
    vocabulary = ["The", "the", "of", "é", "ça", *[f"w{i}" for i in range(60)]]
    text = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.12)), len(vocabulary) - 1)] for _ in range(n))
    rows = [(i, text(rng.randrange(40))) for i in range(150)]
    return rows + [(200, None), (201, ""), (None, text(30)), (3, text(9)), (202, "new words only"), (203, text(6000))]


def _model(docs, order):
    """Chance of a word after a context, by plain recursion over counted phrases."""
    grams = defaultdict(Counter)
    for words in docs:
        padded = ["<"] * (order - 1) + words + [">"]
        for i in range(order - 1, len(padded)):
            for n in range(order):
                grams[n][tuple(padded[i - n : i]), padded[i]] += 1
    singles = Counter({w: c for (_, w), c in grams[0].items()})
    after = defaultdict(dict)
    for n in range(1, order):
        for (context, word), count in grams[n].items():
            after[context][word] = count
    kept = {}
    for n in range(1, order):
        of_count = Counter(grams[n].values())
        kept[n] = discounts([of_count[k] for k in range(1, DISCOUNTED + 2)])

    def chance(context, word):
        if not context:
            return (singles[word] + 0.5) / (sum(singles.values()) + 0.5 * (len(singles) + 1))
        seen = after.get(context)
        if not seen:
            return chance(context[1:], word)
        left = {w: kept[len(context)][min(c, DISCOUNTED + 1)] * c for w, c in seen.items()}
        total = sum(seen.values())
        if sum(left.values()) > total * (1 - 1e-9):
            total += 1
        if word in seen:
            return left[word] / total
        lower = sum(chance(context[1:], w) for w in seen)
        return (1 - sum(left.values()) / total) / (1 - lower) * chance(context[1:], word)

    return chance, singles, after


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_plain_recursion(spark, order):
    rows = _made_up_docs()
    fold = lambda s: "".join(c.lower() if "A" <= c <= "Z" else c for c in s or "").split()
    is_trained = lambda i: i is not None and i % 5 != 1
    chance, singles, after = _model([fold(t) for i, t in rows if is_trained(i)], order)
    for context in [*after][:: max(1, len(after) // 20)]:
        assert sum(chance(context, w) for w in [*singles, None]) == pytest.approx(1)
    expected = []
    for i, text in rows:
        words = ["<"] * (order - 1) + fold(text) + [">"]
        own = range(order - 1, len(words))
        score = sum(math.log10(chance(tuple(words[k - order + 1 : k]), words[k])) for k in own)
        base = sum(math.log10(chance((), words[k])) for k in own)
        expected.append((str(i), is_trained(i), len(own), sum(singles[words[k]] > 0 for k in own), sum(singles.values()), base, score))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, trained int").repartition(3)
    got = score_text(docs, "doc_id % 5 <> 1", order=order, block_words=500).collect()
    key = lambda r: (r[0], r[2], r[5])
    for a, b in zip(sorted(((str(r[0]), *r[1:]) for r in got), key=key), sorted(expected, key=key), strict=True):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:])


def test_no_rows_and_no_training_text(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert score_text(docs.limit(0), "true").count() == 0
    rows = {r.doc_id: r for r in score_text(docs, "false").collect()}
    assert rows[1].train_tokens == 0 and rows[1].n_known == 0 and rows[1].score == pytest.approx(0)
