"""The corpus pipeline and each of its stages."""

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, __toxicity double, __contaminated boolean, size long, copy_key string"


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """A folder with labels and a benchmark, and documents with nulls, repeats and column names that stages might use."""
    rng = random.Random(4)
    text = lambda n, some=(): " ".join(rng.choice(some) if some and i % 5 == 0 else "".join(rng.choices("abcdefgh", k=6)) for i in range(n))
    # Made up for the test: words that stand for insults.
    insults = ["zzoxxer", "zyqqurt", "zwwimpo"]
    texts = {i: text(150) for i in range(60)} | {i: text(150, insults) for i in range(60, 120)}
    passage = text(40)
    texts |= {120: f"{texts[0]} more", 121: texts[1], 122: f"{text(80)} {passage} {text(80)}", 123: "", 124: None, 125: " \n"}
    rows = [(i, t, "en", f"s{i % 4}" if i % 7 else None, len(t or ""), 0.9, True, -1, "x") for i, t in texts.items()]
    rows += [rows[2], (None, text(100), None, None, None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 60)) for i in range(5, 115)] + [(None, None, None), (3, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, passage), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _stage(spark, folder, name, docs=None):
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    if name != "token files":
        assert found.columns == docs.columns
        assert [f.dataType for f in found.schema] == [f.dataType for f in docs.schema]
    return Counter(r.doc_id for r in found.collect())


def test_toxic_documents_go(spark, small):
    assert _stage(spark, small, "toxicity") == Counter([*range(60), *range(120, 126), 2, None])


def test_one_of_each_group_stays(spark, small):
    # The texts without words are three different texts, of which the null one equals the empty one.
    assert _stage(spark, small, "near duplicates") == Counter([*range(120), 122, 123, 125, None])


def test_documents_with_benchmark_passages_go(spark, small):
    assert _stage(spark, small, "benchmark decontamination") == Counter([*range(122), *range(123, 126), 2, None])


def test_mix_repeats_documents(spark, small):
    times = _stage(spark, small, "source mixture")
    assert max(times.values()) > 1 and not {123, 124, 125} & set(times)
    assert all(n <= (6 if i == 2 else 3) for i, n in times.items())


def test_every_document_gets_tokens(spark, small):
    assert _stage(spark, small, "token files") == Counter([*range(126), 2, None])


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_no_documents(spark, small, name):
    none = spark.createDataFrame([], SCHEMA)
    assert not _stage(spark, small, name, none)


def test_whole_pipeline(spark, small):
    found = sorted(corpus_pipeline.run(spark, small).collect(), key=lambda r: r.start)
    assert {r.doc_id for r in found} <= {*range(60), None}
    assert len({r.doc_id for r in found}) > 40
    assert all(a.start + a.n_tokens == b.start for a, b in zip(found, found[1:]))
