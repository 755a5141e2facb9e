"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
A word that compresses to fewer bytes with the toxic dictionary than with the
ordinary one resembles toxic text. How often a document's words gain how many
bytes is turned into a probability by thresholds calibrated on labelled text.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ridelens.llm.tables import by_small_batches

#: A window is a word, or a piece of a very long one. Bytes beyond ASCII count as letters.
WINDOW = re.compile(rb"[a-z\x80-\xff]{1,48}")
#: Follows each window, as zstandard looks for no matches in the last bytes of its input.
TAIL = b" and of the window this is the end\n"

DICTIONARY_BYTES = 32_768
LEVEL = 5
#: Bytes gained with the toxic dictionary; a document is described by its share of windows that gain so many or more.
GAINS = range(1, 11)
#: Windows whose gain a task remembers.
REMEMBERED = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, and the weight of each share in ``GAINS`` followed by a constant."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def _windows(text: str | None) -> list[bytes]:
    return WINDOW.findall((text or "").lower().encode("utf-8", "replace"))


def _settings() -> zstandard.ZstdCompressionParameters:
    return zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=100, dict_size=DICTIONARY_BYTES, write_checksum=0, write_content_size=0, write_dict_id=0
    )


@lru_cache(maxsize=1)  # a task uses one model, and what earlier ones knew takes memory
def _compressors(toxic: bytes, ordinary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor, int, dict]:
    """Both compressors, what the tail alone gains, and the gains known so far."""
    made = []
    for content in (toxic, ordinary):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(compression_params=_settings())
        made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=_settings()))
    return made[0], made[1], len(made[1].compress(b" " + TAIL)) - len(made[0].compress(b" " + TAIL)), {}


def _shares(windows: list[bytes], toxic: bytes, ordinary: bytes) -> np.ndarray:
    """Logarithmic share of windows at or above each gain, and a constant."""
    by_toxic, by_ordinary, tail_gain, known = _compressors(toxic, ordinary)
    if len(known) > REMEMBERED:
        known.clear()
    gained = np.zeros(GAINS[-1] + 1)
    for window, times in Counter(windows).items():
        gain = known.get(window)
        if gain is None:
            text = b" " + window + TAIL
            gain = known[window] = min(len(by_ordinary.compress(text)) - len(by_toxic.compress(text)) - tail_gain, GAINS[-1])
        if gain >= GAINS[0]:
            gained[gain] += times
    above = np.cumsum(gained[::-1])[::-1][GAINS[0] :]
    return np.append(np.log1p(500 * above / max(1, len(windows))), 1.0)


def _contexts(texts: list[list[bytes]]) -> tuple[Counter, int]:
    """In how many different places each window occurs; copied passages count once."""
    places = set()
    for windows in texts:
        places.update(zip([b"", *windows], windows))
    return Counter(window for _, window in places), len(places)


def _dictionary(windows: Sequence[bytes]) -> bytes:
    rows = [b" " + b" ".join(windows[i : i + 6]) + TAIL for i in range(0, len(windows), 6)]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, rows, k=32, d=6, level=LEVEL).as_bytes()
        return trained + b" " + TAIL  # so that the tail costs the same with every dictionary
    except zstandard.ZstdError:  # too little text to train on
        return b"".join(rows)[-DICTIONARY_BYTES:].rjust(8)


def _calibrated(shares: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge."""
    weights = np.zeros(shares.shape[1])
    ridge = np.diag(np.append(np.full(len(weights) - 1, 0.3), 1e-3))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(shares @ weights, -30, 30)))
        slope = shares.T @ (toxic - p) - ridge @ weights
        step = np.linalg.solve((shares * (p * (1 - p))[:, None]).T @ shares + ridge, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def train_toxicity(texts: Sequence[str | None], toxic: Sequence[int]) -> ToxicityModel:
    """Learn from labelled texts (1: toxic, 0: ordinary).

    Toxic documents are mostly ordinary text, so the toxic dictionary is trained
    on the windows that occur in clearly more places of toxic than of ordinary
    documents. With one label only, every text gets about that label's score.
    """
    windows = [_windows(t) for t in texts]
    of = {label: [w for w, y in zip(windows, toxic) if y == label] for label in (0, 1)}
    (seen, places), (ordinary, other_places) = _contexts(of[1]), _contexts(of[0])
    typical = sorted(
        w
        for w, n in seen.items()
        if n >= max(4, places / 50_000) and n / places > 10 * (ordinary[w] + 1) / max(1, other_places)
    )
    rows = [w for w in typical for _ in range(min(50, seen[w]))]
    random.Random(1).shuffle(rows)
    toxic_dictionary = _dictionary(rows)
    ordinary_dictionary = _dictionary([w for text in of[0] for w in text])
    shares = np.array([_shares(w, toxic_dictionary, ordinary_dictionary) for w in windows]).reshape(len(windows), len(GAINS) + 1)
    weights = _calibrated(shares, np.asarray(toxic, float)) if len(windows) else np.zeros(len(GAINS) + 1)
    return ToxicityModel(toxic_dictionary, ordinary_dictionary, tuple(weights.tolist()))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    rows_per_label: int = 1000,
) -> tuple[list[str | None], list[int]]:
    """Texts and labels to train on: at most ``rows_per_label`` of each label, chosen by a hash of the id."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null")
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(rows_per_label) for k in (0, 1)]
    ids = {r.id: r.label for part in chosen for r in part.collect()}
    if not ids:
        return [], []
    picked = docs.sparkSession.createDataFrame(list(ids.items()), "id long, label int")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.join(F.broadcast(picked), "id").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").collect()
    return [r.text for r in rows], [r.label for r in rows]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """All rows and columns of ``docs`` with a score from 0 to 1 appended; higher is likelier toxic.

    Null and empty texts have no windows and get the score of a text without
    any toxic sign. A column that is already named ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)
    kept = [i for i, name in enumerate(docs.columns) if name != score_col]
    fields = [docs.schema.fields[i] for i in kept] + [StructField(score_col, DoubleType())]
    names = [f.name for f in fields]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights = np.array(model.weights)
        for batch in batches:
            sums = [_shares(_windows(t.as_py()), model.toxic, model.ordinary) @ weights for t in batch.column(at)]
            scores = pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + [scores], names)

    return by_small_batches(docs).mapInArrow(score, StructType(fields))
