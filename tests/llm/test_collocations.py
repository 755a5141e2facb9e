import random
import re
from collections import Counter, defaultdict

from ridelens.llm.collocations import count_phrases, find_collocations


def _counts(rows, max_words):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    f[lang or "und", tuple(words[i : i + size])] += 1
    return f, n


def _expected(rows, max_words, top):
    f, n = _counts(rows, max_words)
    found = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= 10}
    ranked = defaultdict(list)
    for (lang, p), a in found.items():
        around = [
            b for (other, q), b in found.items()
            if other == lang and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        ]
        if any(100 * b >= 50 * a for b in around):
            continue
        cuts = [(f[lang, p[:k]], f[lang, p[k:]], k) for k in range(1, len(p))]
        score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for x, y, k in cuts)
        ranked[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return sorted(
        (lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
        for lang, some in ranked.items()
        for i, (score, a, p, left, right) in enumerate(sorted(some)[:top])
    )


def _made_up_texts():
    rng = random.Random(3)
    vocabulary = ["The", "of", "a", "é", "É", "São", "x y", "new", "york", "\U0001f600", "rare", "b"]
    weights = [30, 20, 9, 3, 3, 3, 2, 6, 6, 2, 1, 4]
    rows = []
    for i in range(160):
        words = rng.choices(vocabulary, weights, k=rng.randrange(0, 60))
        marks = rng.choices([" ", "  ", "\t", ", ", "\n", "\v"], [20, 1, 1, 2, 1, 1], k=len(words))
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), "".join(w + m for w, m in zip(words, marks))))
    return rows + [("en", None), ("en", ""), ("xx", "too few words")] + [("en", "Copied over and over")] * 12 + [("fr", "ha " * 5000)]


def test_collocations_equal_those_of_all_phrases(spark):
    rows = _made_up_texts()
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "'x' as phrase").repartition(4)
    for max_words, top in ((3, 20), (4, 2000)):
        got = find_collocations(docs, max_words=max_words, top=top).collect()
        assert sorted(map(tuple, got)) == _expected(rows, max_words, top)


def test_small_groups_give_the_same_counts(spark):
    rows = _made_up_texts()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    expected = sorted((lang, " ".join(p), len(p), a) for (lang, p), a in _counts(rows, 3)[0].items() if a >= 10)
    for size in (40, 10**9):
        counts, _ = count_phrases(docs, group_suffixes=size)
        assert sorted(map(tuple, counts.collect())) == expected


def test_no_phrases(spark):
    docs = spark.createDataFrame([(None, None), ("en", " ")], "lang string, text string")
    assert find_collocations(docs).count() == 0
    assert find_collocations(docs.limit(0)).count() == 0
