"""Intermediate tables in the shared work folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridelens.session import work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: the plan is cut, executors may be lost, and Spark knows the table's size."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_small_batches(df: DataFrame, rows: int = 1000) -> DataFrame:
    """``df`` in a session that hands Python so few rows at once, as whole texts are long."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    return df


def unused_prefix(df: DataFrame) -> str:
    """Underscores with which no column of ``df`` starts."""
    return "_" * (1 + max((len(c) - len(c.lstrip("_")) for c in df.columns), default=0))
