"""Row-set comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("rides", "ride_corrections", "stations", "station_updates", "past_rides", "dock_counts")


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, np.datetime64):
        return _norm(pd.Timestamp(v), digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.ndarray | list | tuple):
        return tuple(_norm(x, digits) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalized(pdf: pd.DataFrame, digits: int = 9) -> list[tuple]:
    rows = [tuple(_norm(v, digits) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]
    return rows


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _same_multiset_in_duckdb(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    con = duckdb.connect()
    con.register("got", got)
    con.register("expected", expected)
    extra = con.execute("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM expected)").fetchall()[0][0]
    missing = con.execute("SELECT count(*) FROM (SELECT * FROM expected EXCEPT ALL SELECT * FROM got)").fetchall()[0][0]
    assert extra == 0 and missing == 0, f"{extra} unexpected rows, {missing} missing rows"


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False, digits: int = 9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    has_float = any(pd.api.types.is_float_dtype(t) for t in list(got.dtypes) + list(expected.dtypes))
    if len(got) > 50_000 and not ordered and not has_float:
        assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
        _same_multiset_in_duckdb(got, expected)
        return
    g, e = normalized(got, digits), normalized(expected, digits)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    bad = [(a, b) for a, b in zip(g, e) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
