"""Operators as stages of a corpus pipeline: functions of (spark, docs, data folder) that return documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import decontamination
from ridelens.llm.mixture import mixed_documents
from ridelens.llm.near_duplicates import keep_one_per_group
from ridelens.llm.queries import END_ID, tokenizer_path
from ridelens.llm.tables import unused_prefix
from ridelens.llm.token_files import document_positions, write_token_files
from ridelens.llm.toxicity import labelled_sample, score_toxicity, train_toxicity
from ridelens.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are likelier ordinary than toxic, learnt from the labels of the data folder."""
    model = train_toxicity(*labelled_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    score = unused_prefix(docs) + "toxicity"
    return score_toxicity(docs, model, score_col=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that share no passage with the benchmark of the data folder."""
    return decontamination.drop_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents; returns where each document lies in them."""
    path = work_dir(spark, "tokens")
    write_token_files(docs, path, tokenizer_path(), END_ID)
    return document_positions(spark, path)
