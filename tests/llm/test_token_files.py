import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelens.llm import token_files
from ridelens.llm.token_files import document_positions, from_planes, read_token_files, to_planes, write_token_files

END = 2


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _made_up_docs():
    rng = random.Random(1)
    word = lambda: rng.choice(["The", "it's", "naïve", "Σας", "4th", "x y", "é", "<|endoftext|>", "…", "\x1c", "日本"])
    texts = ["".join(word() + rng.choice([" ", "\n", "", "\t "]) for _ in range(rng.randrange(50))) for _ in range(80)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return rows + [(500, None, "x"), (501, "", "x"), (3, "again", "x"), (None, "no id", "x"), (502, "long text " * 90_000, "x")]


@pytest.mark.parametrize("chunk_ids", [50, 1 << 20])
def test_files_hold_what_the_tokenizer_gives(spark, scratch, tokenizer_path, chunk_ids):
    rows = _made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    write_token_files(docs, f"{scratch}/out", tokenizer_path, END, chunk_ids=chunk_ids)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encode = lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [END], "<u4").tobytes()
    got = read_token_files(spark, f"{scratch}/out").collect()
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in got) == sorted((str(i), encode(t)) for i, t, _ in rows)

    placed = sorted(document_positions(spark, f"{scratch}/out").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in placed] == sorted((i for i, _, _ in rows if i is not None)) + [None]
    assert [r.start for r in placed] == [0, *np.cumsum([r.n_tokens for r in placed])[:-1].tolist()]
    by_id = {r.doc_id: r.ids_crc32 for r in placed}
    assert by_id[502] == zlib.crc32(encode(rows[-1][1])) and by_id[501] == zlib.crc32(encode(""))


def test_words_that_keep_occurring_are_encoded_once(monkeypatch, tokenizer_path):
    encoded, encode = [], token_files._encode_words
    monkeypatch.setattr(token_files, "REMEMBERED", 1000)
    monkeypatch.setattr(token_files, "_encode_words", lambda words, *more: (encoded.extend(words), encode(words, *more))[1])
    token_files._encoder.cache_clear()
    texts = [f"common n{i}" for i in range(5000)]
    got = list(token_files.encode_texts(texts, tokenizer_path))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert got == [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoded.count(b"common") == 1


def test_planes_are_reversible():
    for ids in (np.zeros(0, "<u4"), np.arange(200_001, dtype="<u4") * 21_001, np.array([2**32 - 1], "<u4")):
        assert (from_planes(to_planes(ids)) == ids).all()


def test_empty_table(spark, scratch, tokenizer_path):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.lit("a").alias("text")).limit(0)
    write_token_files(docs, f"{scratch}/none", tokenizer_path, END)
    assert document_positions(spark, f"{scratch}/none").count() == 0
