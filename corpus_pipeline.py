"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and tokenise documents.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
and read again as the next stage's documents. All but the last keep the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.llm import stages
from ridelens.llm.tables import written

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near duplicates", stages.drop_near_duplicates),
    ("benchmark decontamination", stages.drop_benchmark_text),
    ("source mixture", stages.mix_to_targets),
    ("token files", stages.write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns where each document lies in the token files."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
