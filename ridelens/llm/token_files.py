"""Token ids in compressed byte planes.

Documents are encoded in ascending order of their id. Their token ids are cut
into chunks of whole documents and these into blocks of ``BLOCK_IDS`` ids. A
block is transposed into byte planes (all lowest bytes, then all second bytes
and so on), which compress better than the ids as they stand. An output folder
holds two Parquet tables: ``chunks``, one row per chunk with its planes, and
``index``, which says where each chunk starts in the whole sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelens.llm.tables import by_small_batches

BLOCK_IDS = 1 << 16
#: A chunk ends with the document that brings it to this many ids.
CHUNK_IDS = 1 << 20
#: Words whose ids a task remembers.
REMEMBERED = 200_000

CHUNKS = "part int, chunk int, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"
DOCUMENTS = "part int, chunk int, before long, doc_id long, ids binary"


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str) -> tuple[Tokenizer, int, dict[bytes, bytes], dict[bytes, bytes]]:
    """A tokenizer that gives line breaks an id of their own, that id, and the words known lately and before."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.add_special_tokens(["\n"])
    return tokenizer, tokenizer.token_to_id("\n"), {}, {}


def _encode_words(words: list[bytes], tokenizer: Tokenizer, line_break: int) -> Iterator[bytes]:
    """The ids of each word. One text with a word per line takes less time than many texts."""
    for start in range(0, len(words), 5000):
        lines = b"\n".join([*words[start : start + 5000], b""]).decode()
        ids = np.array(tokenizer.encode_batch_fast([lines], add_special_tokens=False)[0].ids, "<u4")
        ends, data = np.flatnonzero(ids == line_break), ids.tobytes()
        for begin, end in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist()):
            yield data[4 * begin : 4 * end]


def encode_texts(texts: list[str | None], tokenizer_path: str) -> Iterator[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space and never join what it separates: each
    different word is encoded once, and remembered while it keeps occurring.
    Null counts as empty.
    """
    tokenizer, line_break, known, older = _encoder(tokenizer_path)
    for start in range(0, len(texts), 500):
        words = [(t or "").encode("utf-8", "replace").split() for t in texts[start : start + 500]]
        if len(known) > REMEMBERED // 2:
            older.clear()
            older.update(known)
            known.clear()
        unseen = {w for text in words for w in text if w not in known}
        known.update((w, older[w]) for w in unseen if w in older)
        new = [w for w in unseen if w not in known]
        known.update(zip(new, _encode_words(new, tokenizer, line_break), strict=True))
        for text in words:
            yield b"".join(map(known.__getitem__, text))


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The four compressed byte planes of each block."""
    compress = zstandard.ZstdCompressor(level=3).compress
    blocks = [ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
    return [compress(plane.tobytes()) for b in blocks for plane in b.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """Inverse of :func:`to_planes`."""
    read = zstandard.ZstdDecompressor().decompress
    parts = [np.frombuffer(read(p), np.uint8) for p in planes]
    blocks = [np.stack(parts[i : i + 4], axis=1).ravel().view("<u4") for i in range(0, len(parts), 4)]
    return np.concatenate([np.zeros(0, "<u4"), *blocks])


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_ids: int = CHUNK_IDS,
) -> None:
    """Encode all documents and write them below the new folder ``path``, an ``end_id`` after each.

    Documents come in ascending order of their id, null ids last, and of a hash
    of their text among equal ids. Null texts are empty and take one id, their
    end. An empty table writes empty files.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk = TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        pieces: list[bytes] = []

        def packed() -> pa.RecordBatch:
            lengths = [len(p) // 4 for p in pieces]
            planes = to_planes(np.frombuffer(b"".join(pieces), "<u4"))
            row = [part, chunk, sum(lengths), ids, lengths, planes]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            names = ["part", "chunk", "n_ids", "doc_ids", "lengths", "planes"]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names)

        size = 0
        for batch in batches:
            texts = encode_texts(batch.column(1).to_pylist(), tokenizer_path)
            for doc_id, encoded in zip(batch.column(0).to_pylist(), texts):
                ids.append(doc_id)
                pieces.append(encoded + end)
                size += len(encoded) // 4 + 1
                if size >= chunk_ids:
                    yield packed()
                    ids, pieces, size, chunk = [], [], 0, chunk + 1
        if ids:
            yield packed()

    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    by_small_batches(ordered).mapInArrow(pack, CHUNKS).write.parquet(f"{path}/chunks")

    chunks = docs.sparkSession.read.schema(CHUNKS).parquet(f"{path}/chunks").select("part", "chunk", "n_ids", F.size("doc_ids").alias("n_docs"))
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")
    parts = parts.select("part", before.alias("part_start"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("chunk")) - F.col("n_ids")
    index = chunks.withColumn("inside", inside).join(parts, "part")
    index = index.select("part", "chunk", "n_docs", "n_ids", (F.col("part_start") + F.col("inside")).alias("start"))
    index.write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: its id, its chunk, how many ids of the chunk come before it, and its own ids.

    ``ids`` holds little-endian unsigned 32-bit integers, the end included.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, chunk, doc_ids, lengths, planes = (c[row].as_py() for c in batch.columns)
                ends = np.cumsum(lengths)
                data = from_planes(planes).tobytes()
                own = [data[4 * (end - n) : 4 * end] for end, n in zip(ends.tolist(), lengths)]
                columns = [[part] * len(own), [chunk] * len(own), (ends - lengths).tolist(), doc_ids, own]
                kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, k) for x, k in zip(columns, kinds)], ["part", "chunk", "before", "doc_id", "ids"]
                )

    chunks = by_small_batches(spark.read.schema(CHUNKS).parquet(f"{path}/chunks"), 8)
    return chunks.select("part", "chunk", "doc_ids", "lengths", "planes").mapInArrow(unpack, DOCUMENTS)


def document_positions(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the whole sequence: doc_id, start, n_tokens, and the CRC-32 of its ids."""
    rows = read_token_files(spark, path).select(
        "part", "chunk", "before", "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    index = spark.read.parquet(f"{path}/index").select("part", "chunk", F.col("start").alias("chunk_start"))
    start = F.col("chunk_start") + F.col("before")
    return rows.join(index, ["part", "chunk"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
