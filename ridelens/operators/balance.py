"""How bikes pile up at stations: running stock over a day, trucks' moves, and silent stations.

Movements are first added up by station and minute, so windows run over the
minutes of a day or year, however many trips a station has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.joins import attach


def movements(clean: DataFrame) -> DataFrame:
    """(station_id, moved_at, departures, arrivals) by station and minute; unknown stations and stop times don't count."""

    def side(station: str, time: str, departures: int) -> DataFrame:
        rows = clean.where(F.col(station).isNotNull() & F.col(time).isNotNull())
        return rows.select(
            F.col(station).alias("station_id"),
            F.date_trunc("minute", F.col(time)).alias("moved_at"),
            F.lit(departures).alias("departures"),
            F.lit(1 - departures).alias("arrivals"),
        )

    both = side("from_station_id", "trip_start_time", 1).unionByName(side("to_station_id", "trip_stop_time", 0))
    return both.groupBy("station_id", "moved_at").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    )


def daily_stock_changes(clean: DataFrame) -> DataFrame:
    """Flow per station and day, and how far the stock falls and rises on the way, from the day's start.

    All movements of a minute count at once; the start itself counts as no change.
    """
    day = ["station_id", "flow_date"]
    moved = movements(clean).withColumn("flow_date", F.to_date("moved_at"))
    so_far = F.sum(F.col("arrivals") - F.col("departures")).over(Window.partitionBy(*day).orderBy("moved_at"))
    return moved.withColumn("change", so_far).groupBy(*day).agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        (F.sum("arrivals") - F.sum("departures")).alias("net"),
        F.least(F.lit(0), F.min("change")).alias("lowest_change"),
        F.greatest(F.lit(0), F.max("change")).alias("highest_change"),
    )


def counted_bikes(dock_counts: DataFrame) -> DataFrame:
    """(station_id, count_date, bikes): the last count that gives a number, for each station and day that has one."""
    known = dock_counts.where(F.col("bikes").isNotNull())
    return known.groupBy("station_id", "count_date").agg(F.max_by("bikes", "count_id").alias("bikes"))


def rebalancing_report(clean: DataFrame, versions: DataFrame, dock_counts: DataFrame) -> DataFrame:
    """Daily flow and stock changes of each station, and whether it runs empty or overfills.

    ``versions`` is the station history: a day is judged by the capacity valid
    at its start. A flag is null where the count or the capacity is unknown.
    """
    opening = counted_bikes(dock_counts).select("station_id", F.col("count_date").alias("flow_date"), F.col("bikes").alias("opening_bikes"))
    days = daily_stock_changes(clean).join(opening, ["station_id", "flow_date"], "left")
    start = F.col("flow_date").cast("timestamp")
    valid = versions.select(F.col("station_id").alias("id"), "capacity", "valid_from", "valid_to")
    as_of = (F.col("id") == F.col("station_id")) & (F.col("valid_from") <= start)
    rows = days.join(valid, as_of & (F.col("valid_to").isNull() | (start < F.col("valid_to"))), "left")
    return rows.select(
        "station_id", "flow_date", "departures", "arrivals", "net", "lowest_change", "highest_change", "opening_bikes", "capacity",
        (F.col("opening_bikes") + F.col("lowest_change") <= 0).alias("runs_empty"),
        (F.col("opening_bikes") + F.col("highest_change") > F.col("capacity")).alias("overfills"),
    )


def truck_moves(clean: DataFrame, dock_counts: DataFrame) -> DataFrame:
    """Bikes that trucks brought (above 0) or took (below 0): what trips leave unexplained between two days' counts.

    Only stations and days counted on that day and on the next; gaps are never filled.
    """
    order = Window.partitionBy("station_id").orderBy("count_date")
    counted = counted_bikes(dock_counts).select(
        "station_id",
        F.col("count_date").alias("flow_date"),
        "bikes",
        F.lead("bikes").over(order).alias("next_bikes"),
        F.lead("count_date").over(order).alias("next_date"),
    ).where(F.col("next_date") == F.date_add("flow_date", 1))
    net = F.sum(F.col("arrivals") - F.col("departures")).alias("net")
    flow = movements(clean).groupBy("station_id", F.to_date("moved_at").alias("flow_date")).agg(net)
    change = F.coalesce("net", F.lit(0))
    return counted.join(flow, ["station_id", "flow_date"], "left").select(
        "station_id", "flow_date", "bikes", "next_bikes", change.alias("trip_change"),
        (F.col("next_bikes") - F.col("bikes") - change).alias("moved_bikes"),
    )


def silent_periods(clean: DataFrame, threshold: float = 7.0) -> DataFrame:
    """Stretches without a movement at a station that would usually have seen ``threshold`` or more.

    What is usual is the station's share of all movements, applied to those of
    the whole network between the two times. After a station's last movement
    the period is open.
    """
    moved = movements(clean).select("station_id", "moved_at", (F.col("departures") + F.col("arrivals")).alias("moves"))
    minutes = moved.groupBy("moved_at").agg(F.sum("moves").alias("moves")).withColumn("day", F.to_date("moved_at"))
    days = minutes.groupBy("day").agg(F.sum("moves").alias("day_moves"))

    def running(total: str, *keys: str, order: str) -> Column:
        return F.sum(total).over(Window.partitionBy(*keys).orderBy(order))

    before_day = running("day_moves", order="day") - F.col("day_moves")  # one row for each day
    all_moves = F.sum("day_moves").over(Window.partitionBy()).alias("all_moves")
    network = minutes.join(days.select("day", before_day.alias("before_day"), all_moves), "day").select(
        "moved_at",
        (F.col("before_day") + running("moves", "day", order="moved_at")).alias("until"),
        F.col("moves").alias("at_once"),
        "all_moves",
    )
    station = Window.partitionBy("station_id")
    following = station.orderBy("moved_at")
    periods = attach(moved, network, ["moved_at"]).select(
        "station_id",
        F.col("moved_at").alias("silent_from"),
        F.lead("moved_at").over(following).alias("silent_to"),
        (F.coalesce(F.lead(F.col("until") - F.col("at_once")).over(following), "all_moves") - F.col("until")).alias("network_movements"),
        F.sum("moves").over(station).alias("station_moves"),
        "all_moves",
    )
    expected = F.col("network_movements") * F.col("station_moves") / F.col("all_moves")
    return periods.withColumn("expected_movements", expected).where(F.col("expected_movements") >= threshold).select(
        "station_id", "silent_from", "silent_to", "network_movements", "expected_movements"
    )
