"""Reports over the ``breadcrumb`` and ``trip`` tables and the valid raw records.

All of them are aggregations that Spark computes partially on every task before the
shuffle (counts, sums, extremes, ``min_by``/``max_by``, approximate quantiles and
distinct counts), so a hot key costs one partial row per task rather than a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crumbline.functions.geo import grid_cell, haversine_m
from crumbline.functions.times import epoch_seconds, event_timestamp, seconds_between, service_date
from crumbline.operators.sequence import with_previous, with_running_count

INF = float("inf")

# Relative accuracy setting of the approximate quantile sketches: the rank error is
# about 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the approximate distinct counts.
DISTINCT_RSD = 0.01


def is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(INF))


def finite_speeds(breadcrumbs: DataFrame) -> DataFrame:
    return breadcrumbs.where(is_finite(F.col("speed")))


def with_cells(df: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    return df.withColumns({"cell_x": grid_cell(F.col(lon)), "cell_y": grid_cell(F.col(lat))})


# Per-trip summaries -----------------------------------------------------------

def trip_summary(breadcrumbs: DataFrame) -> DataFrame:
    """Per trip: points, first and last time, duration, speed statistics."""
    speed = F.col("speed")
    finite = is_finite(speed)
    return (
        breadcrumbs.groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.min("tstamp").alias("first_ts"),
            F.max("tstamp").alias("last_ts"),
            F.avg(F.when(finite, speed)).alias("mean_speed"),
            F.max(F.when(finite, speed)).alias("max_speed"),
            F.count_if(speed.isNotNull() & (F.abs(speed) == F.lit(INF))).alias("infinite_points"),
            F.count_if(finite & (speed < 0)).alias("negative_points"),
        )
        .select(
            "trip_id", "points", "first_ts", "last_ts",
            seconds_between(F.col("first_ts"), F.col("last_ts"))
            .cast("bigint").alias("duration_s"),
            "mean_speed", "max_speed", "infinite_points", "negative_points",
        )
    )


def trip_endpoints(breadcrumbs: DataFrame) -> DataFrame:
    """First and last position and time of each trip (ordered by time, lat, lon)."""
    point = F.struct("tstamp", "latitude", "longitude")
    return (
        breadcrumbs.groupBy("trip_id")
        .agg(F.min(point).alias("s"), F.max(point).alias("e"))
        .select(
            "trip_id",
            F.col("s.tstamp").alias("start_ts"),
            F.col("s.latitude").alias("start_lat"),
            F.col("s.longitude").alias("start_lon"),
            F.col("e.tstamp").alias("end_ts"),
            F.col("e.latitude").alias("end_lat"),
            F.col("e.longitude").alias("end_lon"),
        )
    )


def implausible_speed_points(breadcrumbs: DataFrame, max_speed: float = 40.0) -> DataFrame:
    """Rows whose speed is infinite, negative or above ``max_speed`` m/s, with the issue."""
    speed = F.col("speed")
    issue = (
        F.when(F.abs(speed) == F.lit(INF), F.lit("infinite"))
        .when(speed < 0, F.lit("negative"))
        .when(speed > max_speed, F.lit("too_fast"))
    )
    return (
        breadcrumbs.select("trip_id", "tstamp", "latitude", "longitude", "speed",
                           issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def trip_gps_gaps(breadcrumbs: DataFrame, min_gap_s: int = 120) -> DataFrame:
    """Pairs of consecutive distinct timestamps of a trip more than ``min_gap_s`` apart."""
    stamps = (
        breadcrumbs.select("trip_id", "tstamp").distinct()
        .withColumn("_minute", F.floor(epoch_seconds(F.col("tstamp")) / 60))
    )
    paired = with_previous(stamps, ["trip_id"], "_minute", ["tstamp"], ["tstamp"])
    gap = seconds_between(F.col("prev_tstamp"), F.col("tstamp"))
    return (
        paired.where(F.col("prev_tstamp").isNotNull() & (gap > min_gap_s))
        .select(
            "trip_id",
            F.col("prev_tstamp").alias("gap_start"),
            F.col("tstamp").alias("gap_end"),
            gap.cast("bigint").alias("gap_seconds"),
        )
    )


def trip_dwell_episodes(breadcrumbs: DataFrame, min_still_s: int = 30) -> DataFrame:
    """Maximal runs of zero-speed rows of a trip lasting at least ``min_still_s`` seconds.

    Rows are ordered by time, then speed, latitude and longitude. A run starts at a
    zero-speed row whose predecessor is not zero-speed; the running count of starts
    labels every row of the run.
    """
    order = ["tstamp", "speed", "latitude", "longitude"]
    rows = breadcrumbs.select(
        "trip_id", *order,
        F.coalesce(F.col("speed") == 0, F.lit(False)).alias("_still"),
        F.floor(epoch_seconds(F.col("tstamp")) / 60).alias("_minute"),
    )
    rows = with_previous(rows, ["trip_id"], "_minute", order, ["_still"])
    rows = rows.withColumn(
        "_start", F.col("_still") & ~F.coalesce(F.col("prev__still"), F.lit(False)))
    rows = with_running_count(rows, ["trip_id"], "_minute", order, "_start", "_run")
    first = F.struct(*order)
    return (
        rows.where(F.col("_still"))
        .groupBy("trip_id", "_run")
        .agg(F.min(first).alias("f"), F.max("tstamp").alias("end_ts"),
             F.count(F.lit(1)).alias("points"))
        .where(seconds_between(F.col("f.tstamp"), F.col("end_ts")) >= min_still_s)
        .select(
            "trip_id",
            F.col("f.tstamp").alias("start_ts"),
            "end_ts",
            "points",
            F.col("f.latitude").alias("latitude"),
            F.col("f.longitude").alias("longitude"),
        )
    )


def trip_distance_check(valid: DataFrame) -> DataFrame:
    """GPS path length against the distance counter, per trip (trip -1 left out).

    Records are ordered by ``ACT_TIME, METERS``, latitude and longitude; the path sums
    great-circle distances between consecutive records. Consecutive records are
    paired within each second and across seconds through a per-second summary, so a
    long trip is never a single window.
    """
    order = ["ACT_TIME", "METERS", "GPS_LATITUDE", "GPS_LONGITUDE"]
    rows = valid.where(F.col("EVENT_NO_TRIP") != -1).select(
        F.col("EVENT_NO_TRIP").alias("trip_id"), *order)
    paired = with_previous(rows, ["trip_id"], "ACT_TIME", order,
                           ["GPS_LATITUDE", "GPS_LONGITUDE"])
    step = haversine_m(F.col("prev_GPS_LATITUDE"), F.col("prev_GPS_LONGITUDE"),
                       F.col("GPS_LATITUDE"), F.col("GPS_LONGITUDE"))
    return (
        paired.groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.coalesce(F.sum(step), F.lit(0.0)).alias("path_m"),
            (F.max("METERS") - F.min("METERS")).alias("odometer_m"),
        )
        .select(
            "trip_id", "points", "path_m", F.col("odometer_m").cast("bigint"),
            F.when(F.col("odometer_m") != 0,
                   F.col("path_m") / F.col("odometer_m")).alias("ratio"),
        )
    )


# Grid and route aggregates ------------------------------------------------------

def speed_grid_cells(breadcrumbs: DataFrame) -> DataFrame:
    """Point count and mean, minimum and maximum finite speed per grid cell."""
    return (
        with_cells(finite_speeds(breadcrumbs))
        .groupBy("cell_x", "cell_y")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.avg("speed").alias("mean_speed"),
            F.min("speed").alias("min_speed"),
            F.max("speed").alias("max_speed"),
        )
    )


def grid_speed_quantiles(breadcrumbs: DataFrame) -> DataFrame:
    """Approximate median and 90th-percentile finite speed per grid cell."""
    q = F.percentile_approx("speed", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        with_cells(finite_speeds(breadcrumbs))
        .groupBy("cell_x", "cell_y")
        .agg(F.count(F.lit(1)).alias("points"), q.alias("q"))
        .select("cell_x", "cell_y", "points",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def distinct_vehicles_per_cell(valid: DataFrame) -> DataFrame:
    """Records and approximate distinct vehicles per grid cell of the raw positions."""
    return (
        with_cells(valid, lon="GPS_LONGITUDE", lat="GPS_LATITUDE")
        .groupBy("cell_x", "cell_y")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct("VEHICLE_ID", DISTINCT_RSD).alias("vehicles"),
        )
    )


def routed_speeds(breadcrumbs: DataFrame, trips: DataFrame) -> DataFrame:
    """Finite-speed breadcrumb rows of trips with a known route, with route and direction.

    Placeholder trips (route -1) are removed from the trip side before the join, so
    their many rows only meet an empty match. The join is by shuffle; adaptive
    execution splits a skewed trip partition.
    """
    routed = trips.where(F.col("route_id") != -1).select("trip_id", "route_id", "direction")
    return finite_speeds(breadcrumbs).join(routed, "trip_id")


def route_hourly_speed(breadcrumbs: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean finite speed per route, direction and hour of day."""
    return (
        routed_speeds(breadcrumbs, trips)
        .groupBy("route_id", "direction", F.hour("tstamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("points"), F.avg("speed").alias("mean_speed"))
    )


def route_speed_quantiles(breadcrumbs: DataFrame, trips: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile finite speed per route and direction."""
    q = F.percentile_approx("speed", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        routed_speeds(breadcrumbs, trips)
        .groupBy("route_id", "direction")
        .agg(F.count(F.lit(1)).alias("points"), q.alias("q"))
        .select("route_id", "direction", "points", F.col("q")[0].alias("p10"),
                F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def trip_duration_quantiles(summary: DataFrame, trips: DataFrame) -> DataFrame:
    """Approximate median and 90th-percentile duration of trips with 2+ points, per route."""
    routed = trips.where(F.col("route_id") != -1).select("trip_id", "route_id")
    q = F.percentile_approx("duration_s", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        summary.where(F.col("points") >= 2).join(routed, "trip_id")
        .groupBy("route_id")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select("route_id", "trips", F.col("q")[0].cast("bigint").alias("p50_s"),
                F.col("q")[1].cast("bigint").alias("p90_s"))
    )


def fastest_trips_per_route(summary: DataFrame, trips: DataFrame, k: int = 3,
                            spread: int = 64) -> DataFrame:
    """Top ``k`` trips per route by mean speed (ties by smaller trip id), with their rank.

    Exact two-stage top-k: trips are first ranked within ``(route, hash bucket)``
    groups and only the best ``k`` of each bucket go on to the per-route ranking, so a
    route with a great many trips (the placeholder route -1) is never ranked in one task.
    """
    ranked = summary.where(F.col("mean_speed").isNotNull()).join(
        trips.select("trip_id", "route_id"), "trip_id"
    ).select("route_id", "trip_id", "mean_speed",
             F.pmod(F.xxhash64("trip_id"), F.lit(spread)).alias("_bucket"))
    order = [F.col("mean_speed").desc(), F.col("trip_id").asc()]
    local = ranked.withColumn(
        "_r", F.row_number().over(Window.partitionBy("route_id", "_bucket").orderBy(*order))
    ).where(F.col("_r") <= k)
    return local.withColumn(
        "rank", F.row_number().over(Window.partitionBy("route_id").orderBy(*order))
    ).where(F.col("rank") <= k).select(
        "route_id", F.col("rank").cast("int"), "trip_id", "mean_speed")


def daily_service_summary(summary: DataFrame, trips: DataFrame) -> DataFrame:
    """Trips, distinct vehicles and points per service day and route."""
    joined = summary.join(trips.select("trip_id", "route_id", "vehicle_id"), "trip_id")
    return (
        joined.groupBy(F.to_date("first_ts").alias("service_date"), "route_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.sum("points").cast("bigint").alias("points"),
        )
    )


def trip_reconciliation(breadcrumbs: DataFrame, trips: DataFrame) -> DataFrame:
    """Trips found in breadcrumbs or the trip table, with point counts and placeholder flag."""
    points = breadcrumbs.groupBy("trip_id").agg(F.count(F.lit(1)).alias("points"))
    table = trips.select("trip_id", "route_id")
    return points.join(table, "trip_id", "full").select(
        "trip_id",
        F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points"),
        "route_id",
        F.when(F.col("route_id").isNotNull(), F.col("route_id") == -1).alias("placeholder"),
    )


# Raw-record reports -------------------------------------------------------------

def vehicle_daily_distance(valid: DataFrame) -> DataFrame:
    """Distance per vehicle and service day, summed over trips from their counters."""
    per_trip = (
        valid.where(F.col("EVENT_NO_TRIP") != -1)
        .groupBy(F.col("VEHICLE_ID").alias("vehicle_id"),
                 service_date(F.col("OPD_DATE")).alias("service_date"), "EVENT_NO_TRIP")
        .agg((F.max("METERS") - F.min("METERS")).alias("meters"))
    )
    return per_trip.groupBy("vehicle_id", "service_date").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("meters").cast("bigint").alias("meters"))


def vehicle_latest_position(valid: DataFrame) -> DataFrame:
    """Each vehicle's latest valid record: time, position and trip."""
    ts = event_timestamp(F.col("OPD_DATE"), F.col("ACT_TIME"))
    rows = valid.select(
        F.col("VEHICLE_ID").alias("vehicle_id"), ts.alias("last_ts"),
        F.col("METERS"), F.col("GPS_LATITUDE").alias("latitude"),
        F.col("GPS_LONGITUDE").alias("longitude"), F.col("EVENT_NO_TRIP").alias("trip_id"))
    key = F.struct("last_ts", "METERS", "latitude", "longitude", "trip_id")
    return rows.groupBy("vehicle_id").agg(F.max(key).alias("k")).select(
        "vehicle_id", "k.last_ts", "k.latitude", "k.longitude", "k.trip_id")


def silent_vehicles(roster: DataFrame, valid: DataFrame) -> DataFrame:
    """Roster vehicles without a valid record on a service day of the data.

    The answer is (fleet x calendar) minus the pairs seen. Both factors are small:
    the roster is a fixed fleet list and the service days are calendar days, which are
    attached, as one sorted array, to every roster id and exploded. The pairs seen come from a distinct
    aggregation and are removed with an anti join.
    """
    day = service_date(F.col("OPD_DATE")).alias("service_date")
    days = valid.select(day).distinct()
    calendar = F.broadcast(days.agg(F.sort_array(F.collect_list("service_date")).alias("days")))
    ids = roster.select("vehicle_id").distinct()
    pairs = ids.join(calendar, how="inner").select(
        "vehicle_id", F.explode("days").alias("service_date"))
    seen = valid.select(F.col("VEHICLE_ID").alias("vehicle_id"), day).distinct()
    return pairs.join(seen, ["vehicle_id", "service_date"], "left_anti")


def seconds_to_clock_table(valid: DataFrame) -> DataFrame:
    """Clock parts of every distinct ``ACT_TIME`` of the valid records."""
    from crumbline.functions.times import seconds_to_clock

    clock = seconds_to_clock(F.col("act_time"))
    return (
        valid.select(F.col("ACT_TIME").alias("act_time")).distinct()
        .select("act_time", clock.alias("c"))
        .select("act_time", "c.hours", "c.minutes", "c.seconds", "c.next_day", "c.hhmmss")
    )
