"""Point speeds and the rows of the ``breadcrumb`` table.

Within each trip, points are ordered by ``ACT_TIME``, then ``METERS``, latitude and
longitude (all service days and sources together). A point's speed is its distance
gain over the previous point divided by the time between them, in metres per second.
Two points at the same second give a null speed when the distance did not change and
an infinite one otherwise. A trip's first point takes the speed of its second point;
a lone point gets none.

The computation never gathers a whole trip in one task. A trip id can be hot (the
not-in-service id -1 collects points of every vehicle and day), so the work is split
in two levels:

1. Rows are grouped by ``(trip, ACT_TIME)``. Inside a group all points share one
   second, so a point's speed there only depends on its neighbour's distance.
2. One leader row per group (its smallest distance) carries the group's summary to a
   window over the trip, ordered by second. ``ACT_TIME`` is validated to lie in
   [0, 172799], so that window holds at most 172,800 rows per trip however many
   points the trip has; it links each group to the previous and next second. The other
   rows go through the same step in groups of their own, one per second, so that the
   rows are sorted once for each level.

Leaders then get the cross-second speed and all other rows the within-second one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbline.functions.times import event_timestamp, service_date
from crumbline.schemas import (
    PLACEHOLDER_DIRECTION,
    PLACEHOLDER_ROUTE,
    PLACEHOLDER_SERVICE_KEY,
)

TRIP = "EVENT_NO_TRIP"
SECOND = "ACT_TIME"
# Order of points within a second of a trip. Ties go by service day, then by the trailing columns, which
# only make what is left reproducible.
POINT_ORDER = ("METERS", "GPS_LATITUDE", "GPS_LONGITUDE")
TIE_ORDER = ("OPD_DATE", "VEHICLE_ID", "EVENT_NO_STOP", "GPS_SATELLITES", "GPS_HDOP")


def _same_second_speed(delta: F.Column) -> F.Column:
    """Speed between two points of one second: null without movement, else infinite."""
    return (F.when(delta > 0, F.lit(float("inf")))
            .when(delta < 0, F.lit(float("-inf"))))


def point_speeds(valid: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Add ``speed`` (double, possibly null or infinite) to every valid record.

    ``extra_keys`` split trips further (for example by source file) when speeds must
    restart at those boundaries; by default a trip is the whole ``EVENT_NO_TRIP``.
    """
    trip_keys = [TRIP, *extra_keys]
    second = Window.partitionBy(*trip_keys, SECOND).orderBy(
        *POINT_ORDER, service_date(F.col("OPD_DATE")), *TIE_ORDER)
    whole_second = second.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    staged = valid.select(
        "*",
        F.lag("METERS").over(second).alias("_prev_m"),
        F.lead("METERS").over(second).alias("_next_m"),
        F.max("METERS").over(whole_second).alias("_max_m"),
        F.count(F.lit(1)).over(whole_second).alias("_n"),
    )

    # Level 2: one row per (trip, second), ordered by second within the trip. The leader is the row
    # without a predecessor in its second (METERS is never null in valid records); the key ``_own`` keeps
    # all other rows away from the leaders.
    across = Window.partitionBy(*trip_keys, "_own").orderBy(SECOND)
    linked = staged.withColumn("_own", F.when(F.col("_prev_m").isNotNull(), F.col(SECOND))).select(
        "*",
        F.lag(SECOND).over(across).alias("_prev_t"),
        F.lag("_max_m").over(across).alias("_prev_max_m"),
        F.lead(SECOND).over(across).alias("_next_t"),
        F.lead("METERS").over(across).alias("_next_min_m"),
    )
    m, t = F.col("METERS"), F.col(SECOND)
    backward = (m - F.col("_prev_max_m")).cast("double") / (t - F.col("_prev_t")).cast("double")
    forward = ((F.col("_next_min_m") - m).cast("double")
               / (F.col("_next_t") - t).cast("double"))
    speed = (
        F.when(F.col("_prev_m").isNotNull(), _same_second_speed(m - F.col("_prev_m")))
        .when(F.col("_prev_t").isNotNull(), backward)
        # The trip's first point takes its successor's speed.
        .when(F.col("_n") >= 2, _same_second_speed(F.col("_next_m") - m))
        .when(F.col("_next_t").isNotNull(), forward)
    )
    return linked.select(*valid.columns, speed.alias("speed"))


def breadcrumb_rows(valid: DataFrame, with_service_date: bool = False) -> DataFrame:
    """Rows of the ``breadcrumb`` table from valid records.

    Columns ``tstamp, latitude, longitude, speed, trip_id`` (and ``service_date`` when
    asked). Rows whose speed is null are left out; negative and infinite speeds stay.
    """
    cols = [
        event_timestamp(F.col("OPD_DATE"), F.col(SECOND)).alias("tstamp"),
        F.col("GPS_LATITUDE").alias("latitude"),
        F.col("GPS_LONGITUDE").alias("longitude"),
        F.col("speed"),
        F.col(TRIP).alias("trip_id"),
    ]
    if with_service_date:
        cols.insert(0, service_date(F.col("OPD_DATE")).alias("service_date"))
    return point_speeds(valid).where(F.col("speed").isNotNull()).select(*cols)


def trip_first_vehicles(valid: DataFrame) -> DataFrame:
    """Each trip id of the valid records with the vehicle of its earliest record.

    Earliest means smallest ``(ACT_TIME, METERS, VEHICLE_ID)``, ignoring the day. The
    aggregate is computed partially on every task before the shuffle, so a hot trip id
    costs one small row per task.
    """
    return valid.groupBy(F.col(TRIP).alias("trip_id")).agg(
        F.min_by("VEHICLE_ID", F.struct(SECOND, "METERS", "VEHICLE_ID")).alias("vehicle_id")
    )


def placeholder_trips(valid: DataFrame, trips: DataFrame) -> DataFrame:
    """Placeholder ``trip`` rows for trip ids of valid records absent from ``trips``."""
    firsts = trip_first_vehicles(valid)
    return firsts.join(trips.select("trip_id"), "trip_id", "left_anti").select(
        "trip_id",
        F.lit(PLACEHOLDER_ROUTE).cast("bigint").alias("route_id"),
        "vehicle_id",
        F.lit(PLACEHOLDER_SERVICE_KEY).alias("service_key"),
        F.lit(PLACEHOLDER_DIRECTION).alias("direction"),
    )
