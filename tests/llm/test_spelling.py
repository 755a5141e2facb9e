import random
import re
from collections import Counter

import pytest

from ridelens.llm.spelling import count_words, near_words, spelling_forms


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts, ratio):
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * n else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts.get(form[w], -1)) for w, n in counts.items())


def _made_up_words():
    """Made-up words and slips in them, with accents, repeated letters, anagrams and chains of ever rarer forms."""
    rng = random.Random(5)
    words = {"aaaaaa": 9, "aaaaaaa": 45, "aaaaaaaa": 225, "aaaaaaaaa": 1125, "listen": 40, "silent": 40, "" : 7, "é": 50}
    for _ in range(150):
        word = "".join(rng.choice("aabcdeéïz") for _ in range(rng.randrange(1, 11)))
        words[word] = rng.choice([5, 6, 40, 300, 2000])
        for _ in range(4):
            i = rng.randrange(len(word) + 1)
            slip = word[:i] + rng.choice(["", "x", "é"]) + word[i + rng.randrange(2) :]
            words.setdefault(slip, rng.choice([5, 5, 8, 60]))
    return words


def test_forms_equal_those_of_all_pairs(spark):
    counts = _made_up_words()
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    got = [(r.word, r.form or "", r.root, r.n, r.n_near, -1 if r.form_n is None else r.form_n) for r in spelling_forms(words).collect()]
    assert sorted(got) == _expected(counts, 5)
    pairs = near_words(words).collect()
    assert len(pairs) == len({(r.word, r.near) for r in pairs}) == sum(r[4] for r in _expected(counts, 5))


def test_words_are_counted_over_whole_texts(spark):
    long = "Wörter ÉTUDES études abcdefg× abc " * 3000
    texts = [long, None, "", "WÖRTER wörter", "abcdef", "abcdef"] + ["rarely"] * 4
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "word int, text string")
    runs = re.findall("[A-Za-zÀ-ÿ]+", " ".join(t or "" for t in texts))
    lower = Counter("".join(c.lower() if c < "\x80" else c for c in run) for run in runs)
    expected = {w: n for w, n in lower.items() if len(w) >= 6 and n >= 5}
    assert {r.word: r.n for r in count_words(docs).collect()} == expected and len(expected) == 4


def test_no_words(spark):
    docs = spark.createDataFrame([(None,)], "text string")
    assert spelling_forms(count_words(docs)).count() == 0
    with pytest.raises(ValueError, match="ratio"):
        spelling_forms(count_words(docs), ratio=1)
