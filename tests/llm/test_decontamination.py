import hashlib
import random
import re

from ridelens.llm.decontamination import find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def _brute_force(docs, items, span=10):
    out = []
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for item_id, item in items:
            own = _words(item)
            size = min(len(own), span)
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= {item_id} - {None}
        ids = ",".join(sorted(map(str, found)))
        out.append((doc_id, len(words), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    return out


def _made_up_texts():
    rng = random.Random(5)
    vocabulary = ["Ab", "cd", "é", "x9", "the", "of", "ÉÀ", "k"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([1, 3, 9, 10, 11, 40, 80])]
    items[0] = (0, "rare")
    items += [(6, items[6][1]), (None, "only this unlisted passage"), (8, None), (9, ""), (10, "...")]
    docs = [(i, text(rng.randrange(60))) for i in range(40)]
    docs += [(100 + i, f"{text(30)} {item or ''} {text(5)}") for i, (_, item) in enumerate(items)]
    docs += [(200, " ".join(items[5][1].split()[:9])), (201, " ".join(items[5][1].split()[3:13]))]
    docs += [(300, None), (301, ""), (302, "- -"), (None, items[4][1]), (302, "- -"), (303, f"{text(3000)} " * 60)]
    return docs, items


def test_equals_brute_force(spark):
    docs, items = _made_up_texts()
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_hit int").repartition(3)
    for block_words in (20, 4_000_000):
        got = find_benchmark_text(
            table, spark.createDataFrame(items, "item_id long, text string"), block_words=block_words
        )
        key = lambda r: str(r)
        assert sorted(map(tuple, got.collect()), key=key) == sorted(_brute_force(docs, items), key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert find_benchmark_text(docs.limit(0), items).count() == 0
    row = find_benchmark_text(docs, items.limit(0)).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (3, 0, False)
