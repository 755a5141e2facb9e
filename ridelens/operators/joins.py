"""Attaching a keyed side table to a large table without shuffling the large one.

The side tables here are aggregates with one row per key (peer groups,
stations, routes). Their size is measured before the join: the side is
written once as a small table under the session's checkpoint folder and its
row count read back. Below ``broadcast_limit_rows`` it is broadcast and the
large table streams through a hash join with no exchange at all; above it the
join falls back to a shuffle join, where adaptive execution splits any
oversized partition of the large side (a hot key has a single row on the side
table, so splitting is cheap). Keys compare null-safe: a NULL key is a group
of its own. The written side is computed exactly once, survives the loss of
an executor, and holds no executor memory after the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.session import work_dir

DEFAULT_BROADCAST_LIMIT_ROWS = 1_000_000


def measured(side: DataFrame) -> tuple[DataFrame, int]:
    """Write a (small) side table once and return it read back, with its row count."""
    spark = side.sparkSession
    path = work_dir(spark, "side")
    side.write.parquet(path)
    kept = spark.read.parquet(path)
    return kept, kept.count()


def null_safe_join(
    big: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_side: bool = False,
) -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; the side's key columns are dropped."""
    renamed = {k: f"__side_{i}" for i, k in enumerate(keys)}
    s = side.withColumnsRenamed(renamed)
    if broadcast_side:
        s = F.broadcast(s)
    cond = None
    for k, alias in renamed.items():
        c = big[k].eqNullSafe(s[alias])
        cond = c if cond is None else cond & c
    joined = big.join(s, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*renamed.values())


def attach(
    big: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_limit_rows: int = DEFAULT_BROADCAST_LIMIT_ROWS,
) -> DataFrame:
    """Join a keyed side table to ``big``, broadcasting it only when it is measured small."""
    kept, rows = measured(side)
    return null_safe_join(big, kept, keys, how=how, broadcast_side=rows <= broadcast_limit_rows)
