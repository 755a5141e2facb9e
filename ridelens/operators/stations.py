"""Station dimension: current state, version history, as-of lookups and name checks.

Station tables are small dimensions (one row per station and change), but
trips are not: every join of trips with station data measures the station
side first and broadcasts it, so the trip table streams through without a
shuffle; a hot station costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.text import normalize_name, strip_spaces
from ridelens.functions.times import parse_any_time
from ridelens.operators.joins import DEFAULT_BROADCAST_LIMIT_ROWS, attach, measured

# Start of the station list's validity: the stations table describes 2018-01-01.
BASE_VALID_FROM = "2018-01-01 00:00:00"


def _order_key() -> F.Column:
    return F.struct(F.col("effective_at"), F.col("update_id"))


def distinct_updates(updates: DataFrame) -> DataFrame:
    """Station changes with re-delivered copies (same update_id) counted once."""
    return updates.dropDuplicates(["update_id"])


def fold_updates(updates: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per station, the state after its last change (by effective_at, then update_id).

    Name is the last non-NULL name, trimmed. An aggregate of maxima, so the
    result depends neither on the order changes arrive in nor on copies; on a
    stream ``dedupe`` can be off, which keeps no state per update id.
    """
    named = F.when(F.col("station_name").isNotNull(), _order_key())
    rows = distinct_updates(updates) if dedupe else updates
    return rows.groupBy("station_id").agg(
        F.max_by(F.struct("capacity", "lat", "lon", "status"), _order_key()).alias("last"),
        F.max_by(strip_spaces(F.col("station_name")), named).alias("u_name"),
        F.max("effective_at").alias("updated_at"),
    )


def current_dimension(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Every station of either table with its current state; retired stations kept."""
    return dimension_from_folded(stations, fold_updates(updates))


def dimension_from_folded(stations: DataFrame, folded: DataFrame) -> DataFrame:
    """The current dimension from the start-of-year list and the per-station folded changes."""
    base = stations.select(
        "station_id",
        strip_spaces(F.col("station_name")).alias("s_name"),
        F.col("capacity").alias("s_capacity"),
        F.col("lat").alias("s_lat"),
        F.col("lon").alias("s_lon"),
        "district",
    )
    j = base.join(folded, "station_id", "full_outer")
    has_upd = F.col("updated_at").isNotNull()
    return j.select(
        "station_id",
        F.coalesce(F.col("u_name"), F.col("s_name")).alias("station_name"),
        F.when(has_upd, F.col("last.capacity")).otherwise(F.col("s_capacity")).alias("capacity"),
        F.when(has_upd, F.col("last.lat")).otherwise(F.col("s_lat")).alias("lat"),
        F.when(has_upd, F.col("last.lon")).otherwise(F.col("s_lon")).alias("lon"),
        "district",
        F.when(has_upd, F.col("last.status")).otherwise(F.lit("active")).alias("status"),
        "updated_at",
    )


def history(stations: DataFrame, updates: DataFrame, base_valid_from: str = BASE_VALID_FROM) -> DataFrame:
    """Every version of every station with its validity interval [valid_from, valid_to)."""
    base = stations.select(
        "station_id",
        F.lit(-1).cast("bigint").alias("update_id"),
        strip_spaces(F.col("station_name")).alias("station_name"),
        "capacity",
        "lat",
        "lon",
        F.lit("active").alias("status"),
        F.to_timestamp(F.lit(base_valid_from)).alias("valid_from"),
    )
    changes = distinct_updates(updates).select(
        "station_id",
        "update_id",
        strip_spaces(F.col("station_name")).alias("station_name"),
        "capacity",
        "lat",
        "lon",
        "status",
        F.col("effective_at").alias("valid_from"),
    )
    w = Window.partitionBy("station_id").orderBy("valid_from", "update_id")
    carried = F.last("station_name", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return base.unionByName(changes).select(
        "station_id",
        F.row_number().over(w).alias("version"),
        carried.alias("station_name"),
        "capacity",
        "lat",
        "lon",
        "status",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
    )


def name_as_of(
    trips: DataFrame,
    versions: DataFrame,
    id_col: str,
    time_col: str,
    out_col: str,
    broadcast_limit_rows: int = DEFAULT_BROADCAST_LIMIT_ROWS,
) -> DataFrame:
    """Append the station name valid for ``id_col`` at ``time_col`` (as-of join)."""
    v, rows = measured(
        versions.select(
            F.col("station_id").alias("__sid"),
            F.col("valid_from").alias("__from"),
            F.col("valid_to").alias("__to"),
            F.col("station_name").alias(out_col),
        )
    )
    if rows <= broadcast_limit_rows:
        v = F.broadcast(v)
    t = F.col(time_col)
    cond = (
        (trips[id_col] == v["__sid"])
        & (v["__from"] <= t)
        & (v["__to"].isNull() | (t < v["__to"]))
    )
    return trips.join(v, cond, "left").drop("__sid", "__from", "__to")


def trips_with_names_as_of(clean: DataFrame, versions: DataFrame) -> DataFrame:
    t = clean.select("trip_id", "from_station_id", "to_station_id", "trip_start_time", "trip_stop_time")
    t = name_as_of(t, versions, "from_station_id", "trip_start_time", "from_name_as_of")
    t = name_as_of(t, versions, "to_station_id", "trip_stop_time", "to_name_as_of")
    return t.select("trip_id", "from_station_id", "from_name_as_of", "to_station_id", "to_name_as_of")


def _station_name_pairs(raw: DataFrame) -> DataFrame:
    frm = raw.select(F.col("from_station_id").alias("station_id"), F.col("from_station_name").alias("name"))
    to = raw.select(F.col("to_station_id").alias("station_id"), F.col("to_station_name").alias("name"))
    return frm.unionByName(to).where(F.col("station_id").isNotNull() & F.col("name").isNotNull())


def name_variants(raw: DataFrame) -> DataFrame:
    """Printed names per station grouped by their normalised form.

    Pairs are first reduced to distinct (station, name) with their use counts,
    so the Python normalisation runs once per spelling, not once per trip.
    """
    spellings = _station_name_pairs(raw).groupBy("station_id", "name").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.withColumn("normalized_name", normalize_name(F.col("name")))
        .groupBy("station_id", "normalized_name")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("uses"))
    )


def orphan_stations(raw: DataFrame, stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Station ids used by trips that neither station table knows, per role."""
    known = stations.select("station_id").unionByName(updates.select("station_id")).distinct()
    start = parse_any_time("trip_start_time")
    uses = raw.select(
        F.col("from_station_id").alias("station_id"), F.lit("from").alias("role"), start.alias("start")
    ).unionByName(
        raw.select(F.col("to_station_id").alias("station_id"), F.lit("to").alias("role"), start.alias("start"))
    ).where(F.col("station_id").isNotNull())
    orphans = attach(uses, known, ["station_id"], how="left_anti")
    return orphans.groupBy("station_id", "role").agg(
        F.count(F.lit(1)).alias("rows"), F.min("start").alias("first_start")
    )


def recover_ids(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Trips with missing station ids filled in from the printed names, and flags that say which were.

    A name counts if exactly one station has borne it in any of its versions;
    case, accents and spacing don't matter. Only the different names printed
    without an id are normalised and looked up; trips are not shuffled.
    """
    borne = versions.select("station_id", normalize_name("station_name").alias("name")).where("name <> ''")
    owners = borne.groupBy("name").agg(F.min("station_id").alias("found"), F.max("station_id").alias("last")).where("found = last")
    printed = [
        trips.where(F.col(f"{end}_station_id").isNull()).select(F.col(f"{end}_station_name").alias("printed")) for end in ("from", "to")
    ]
    names = printed[0].union(printed[1]).where("printed is not null").distinct()
    found, rows = measured(names.withColumn("name", normalize_name("printed")).join(owners, "name").select("printed", "found"))
    for end in ("from", "to"):
        known, name = F.col(f"{end}_station_id"), F.when(F.col(f"{end}_station_id").isNull(), F.col(f"{end}_station_name"))
        lookup = found.select(F.col("printed").alias("__printed"), F.col("found").alias("__found"))
        lookup = F.broadcast(lookup) if rows <= DEFAULT_BROADCAST_LIMIT_ROWS else lookup
        trips = trips.join(lookup, name == F.col("__printed"), "left").withColumns(
            {f"{end}_station_id": F.coalesce(known, "__found"), f"{end}_recovered": F.col("__found").isNotNull()}
        ).drop("__printed", "__found")
    return trips
