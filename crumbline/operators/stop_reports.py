"""Reports from stop-event rows: headways, dwell, boardings, arrival times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crumbline.functions.times import day_plus_seconds


def cell_int(name: str) -> Column:
    """A stop row cell as an integer; null when absent or not integer text."""
    return F.col("cells").getItem(name).try_cast("bigint")


def trip_number() -> Column:
    return F.col("trip_id").try_cast("bigint")


def stop_arrival_timestamps(stop_rows: DataFrame) -> DataFrame:
    """Each stop row's arrival time: page date at midnight plus ``arrive_time`` seconds.

    It is null where it would lie outside the years 1 to 9999.
    """
    seconds = cell_int("arrive_time")
    first, last = (F.date_diff(F.lit(day).cast("date"), "page_date").cast("long") * 86_400
                   for day in ("0001-01-01", "9999-12-31"))
    return stop_rows.select(
        "page_id", "table_no", "row_no", "trip_id",
        F.when(seconds.between(first, last + 86_399), day_plus_seconds(F.col("page_date"), seconds)).alias("arrive_ts"),
    )


def headway_by_stop(stop_rows: DataFrame) -> DataFrame:
    """Arrivals and mean and maximum headway per day, route, direction and stop location.

    Visits are distinct ``(day, route, direction, location, trip, arrival)``; headways
    are differences between consecutive arrivals. The mean of consecutive differences
    telescopes to (last - first) / (visits - 1). A group is one stop on one day of one
    route, so its window is bounded by that day's service.
    """
    visits = (
        stop_rows.where(F.col("page_date").isNotNull() & (trip_number() > 0))
        .select(
            F.col("page_date").alias("service_date"),
            cell_int("route_number").alias("route_number"),
            cell_int("direction").alias("direction"),
            cell_int("location_id").alias("location_id"),
            trip_number().alias("trip_no"),
            cell_int("arrive_time").alias("arrive_time"),
        )
        .na.drop(subset=["route_number", "direction", "location_id", "arrive_time"])
        .distinct()
    )
    group = ["service_date", "route_number", "direction", "location_id"]
    w = Window.partitionBy(*group).orderBy("arrive_time", "trip_no")
    gaps = visits.withColumn("_gap", F.col("arrive_time") - F.lag("arrive_time").over(w))
    return gaps.groupBy(*group).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.avg("_gap").alias("mean_headway_s"),
        F.max("_gap").cast("bigint").alias("max_headway_s"),
    )


def stop_dwell_by_location(stop_rows: DataFrame) -> DataFrame:
    """Visits, mean dwell and total boardings and alightings per stop location."""
    visits = (
        stop_rows.where(trip_number() > 0)
        .select(
            trip_number().alias("trip_no"),
            cell_int("location_id").alias("location_id"),
            cell_int("arrive_time").alias("arrive_time"),
            cell_int("dwell").alias("dwell"),
            cell_int("ons").alias("ons"),
            cell_int("offs").alias("offs"),
        )
        .na.drop(subset=["location_id", "arrive_time"])
        .distinct()
    )
    return visits.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("dwell").alias("mean_dwell_s"),
        F.coalesce(F.sum("ons"), F.lit(0)).cast("bigint").alias("ons"),
        F.coalesce(F.sum("offs"), F.lit(0)).cast("bigint").alias("offs"),
    )


def route_daily_boardings(stop_rows: DataFrame) -> DataFrame:
    """Trips, boardings and alightings per route and service day."""
    visits = (
        stop_rows.where(F.col("page_date").isNotNull() & (trip_number() > 0))
        .select(
            F.col("page_date").alias("service_date"),
            cell_int("route_number").alias("route_number"),
            trip_number().alias("trip_no"),
            cell_int("location_id").alias("location_id"),
            cell_int("arrive_time").alias("arrive_time"),
            cell_int("ons").alias("ons"),
            cell_int("offs").alias("offs"),
        )
        .na.drop(subset=["route_number", "location_id", "arrive_time"])
        .distinct()
    )
    return visits.groupBy("service_date", "route_number").agg(
        F.count_distinct("trip_no").alias("trips"),
        F.coalesce(F.sum("ons"), F.lit(0)).cast("bigint").alias("ons"),
        F.coalesce(F.sum("offs"), F.lit(0)).cast("bigint").alias("offs"),
    )
