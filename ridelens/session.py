"""Session settings the ride jobs rely on, and where jobs write their tables.

Every job reads time text as UTC wall time and takes calendar fields in UTC,
so a job pins the session time zone before it builds a plan. Tables a job
writes go under a work folder: the reliable folder the cluster names in
``spark.checkpoint.dir``. Only a local session without one gets a fresh
scratch folder of its own; a cluster session without one is an error, since a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(app_name: str = "ridelens", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and shuffle sizes at run time and splits
    skewed join partitions; the session time zone is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, as every ride job requires."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``; a local session without one gets a new
    scratch folder, a cluster session without one raises.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor "
            "can reach (HDFS, S3, ...) before running ride jobs"
        )
    local = tempfile.mkdtemp(prefix="ridelens-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, inside the session's checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/ridelens/{name}-{uuid.uuid4().hex[:12]}"


def is_missing_table(error: AnalysisException) -> bool:
    """Whether reading failed because the folder does not exist or holds no files yet."""
    return (error.getCondition() or "") in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


# --- output runs: each run writes a fresh folder and then commits it ---------------------------------


def start_run(output_dir: str, name: str = "run") -> str:
    """A new, not yet existing folder under ``output_dir`` for one run's tables.

    Runs never overwrite or delete earlier outputs; the latest committed run is
    the current one (see :func:`commit_run` and :func:`latest_run`).
    """
    return f"{output_dir.rstrip('/')}/{name}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit_run(spark: SparkSession, output_dir: str, run_dir: str) -> None:
    """Record ``run_dir`` as the current run of ``output_dir`` (after all its tables are written)."""
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(stamp, run_dir)], "stamp string, run_dir string").coalesce(1).write.parquet(
        f"{output_dir.rstrip('/')}/_runs/{stamp}"
    )


def latest_run(spark: SparkSession, output_dir: str) -> str:
    """The folder of the most recently committed run of ``output_dir``."""
    rows = spark.read.option("recursiveFileLookup", True).parquet(f"{output_dir.rstrip('/')}/_runs").collect()
    return max((r["stamp"], r["run_dir"]) for r in rows)[1]
