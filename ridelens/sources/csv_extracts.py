"""Reading quarterly ride extracts delivered as delimited text files.

All files are read in one scan with one declared schema: no inference pass
over the data, one set of column types, and every file's header is checked
against the schema's names so that a file with moved or renamed columns fails
the read instead of silently mixing columns up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.sources.tables import RAW_RIDES_SCHEMA

# How timestamp fields (received_at) are written in the extracts: ISO text with
# microseconds and a UTC offset, e.g. 2018-04-13T06:00:00.001909Z.
EXTRACT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv_extracts(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType = RAW_RIDES_SCHEMA,
    sep: str = ",",
    file_column: str | None = None,
    timestamp_format: str = EXTRACT_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Read extract files (or folders of them) with a header and a declared schema.

    Fields with the separator or quotes are quoted, with quotes doubled. Empty
    fields read as NULL. A header that differs from the schema's column names
    fails the read. With ``file_column`` the path of the file each row came
    from is appended under that name.
    """
    if isinstance(paths, str):
        paths = [paths]
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("timestampFormat", timestamp_format)
        .schema(schema)
        .csv(list(paths))
    )
    if file_column:
        df = df.withColumn(file_column, F.col("_metadata.file_path"))
    return df


def csv_scan(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Read delimited text with a header, inferring column types.

    Inference costs an extra pass over the files; use read_csv_extracts with a
    declared schema for large inputs.
    """
    return spark.read.csv(path if isinstance(path, str) else list(path), header=True, inferSchema=True, sep=sep, escape='"')
