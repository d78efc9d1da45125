"""Stop events beside other data: breadcrumbs of the same trip, the timetable, the other stop feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbline.functions.times import epoch_seconds, service_date
from crumbline.operators import messages
from crumbline.operators.reports import finite_speeds
from crumbline.operators.stop_reports import cell_int, trip_number
from crumbline.schemas import STOP_TRIP_FIELDS

# Segments share time buckets of at least 2 ** 10 seconds, some 17 minutes.
LEAST_LEVEL = 10


def _visits(stop_rows: DataFrame, *cells: str) -> DataFrame:
    """Different stop visits of real trips on dated pages, with the named cells as integers."""
    return stop_rows.where(F.col("page_date").isNotNull() & (trip_number() > 0)).select(
        "page_date", trip_number().alias("trip_no"), *(cell_int(name).alias(name) for name in cells)).na.drop().distinct()


def stop_location_positions(stop_rows: DataFrame, valid: DataFrame, limit_s: int = 30) -> DataFrame:
    """Mean position of each stop location, from the breadcrumb nearest in time to each bus's arrival.

    A breadcrumb counts if it has the visit's trip and service day and lies at most ``limit_s`` seconds
    from the arrival; of two equally near ones the earlier counts. Breadcrumbs are first reduced to one
    a second, so a trip's window on one day has at most 172,800 of them, and each visit looks at the
    last one before and the first one after it instead of being joined with all in reach.
    """
    visits = _visits(stop_rows, "location_id", "arrive_time")
    seconds = valid.groupBy(service_date(F.col("OPD_DATE")).alias("page_date"), F.col("EVENT_NO_TRIP").alias("trip_no"),
                            F.col("ACT_TIME").alias("time")).agg(
        F.min(F.struct("ACT_TIME", "METERS", "GPS_LATITUDE", "GPS_LONGITUDE")).alias("point"))
    both = seconds.withColumn("location_id", F.lit(None).cast("long")).unionByName(
        visits.withColumnRenamed("arrive_time", "time").withColumn("point", F.lit(None).cast(
            seconds.schema["point"].dataType)))
    trip = Window.partitionBy("page_date", "trip_no").orderBy("time")
    until = trip.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # In reverse order this takes one pass. A frame that reaches forward to the end is read anew for each row.
    since = Window.partitionBy("page_date", "trip_no").orderBy(F.desc("time")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = both.select("location_id", "time", F.last("point", ignorenulls=True).over(until).alias("before"),
                         F.last("point", ignorenulls=True).over(since).alias("after")).where(
        F.col("location_id").isNotNull())

    def near(point: str) -> F.Column:
        away = F.abs(F.try_subtract(F.col(f"{point}.ACT_TIME"), F.col("time")))
        return F.when(away <= limit_s, F.struct(away.alias("away"), F.col(point).alias("point")))

    nearest = F.least(near("before"), near("after"))
    return placed.select("location_id", nearest["point"].alias("match")).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count("match").alias("matched"),
        F.avg("match.GPS_LATITUDE").alias("latitude"), F.avg("match.GPS_LONGITUDE").alias("longitude"))


def stop_segment_speeds(segments: DataFrame, breadcrumbs: DataFrame) -> DataFrame:
    """Mean breadcrumb speed between consecutive stops, per route and direction.

    A breadcrumb lies on each segment of its trip that it falls into, from the first arrival up to the
    second. Segments and breadcrumbs meet in time buckets. A segment uses buckets at least as long as
    itself, so that it lies in two at most, and a breadcrumb looks only into buckets of the lengths that
    its trip's segments use: one, save for very long segments.
    """
    epoch = F.lit("1970-01-01").cast("date")
    midnight = F.date_diff("page_date", epoch).cast("long") * 86_400
    timed = segments.withColumns({
        "start": F.try_add(midnight, F.col("arrive_time")), "end": F.try_add(midnight, F.col("next_arrive_time")),
    }).where(F.col("end") > F.col("start")).withColumn(
        "level", F.greatest(F.lit(LEAST_LEVEL), F.ceil(F.log2((F.col("end") - F.col("start")).cast("double")))).cast("int"))

    def bucket(second: F.Column) -> F.Column:
        return F.call_function("shiftright", second, F.col("level"))

    placed = timed.withColumn("bucket", F.explode(F.array_distinct(F.array(
        bucket(F.col("start")), bucket(F.col("end") - 1)))))
    levels = timed.select(F.col("trip_no").alias("trip_id"), "level").distinct()
    # A column that may be null is tested for that below the join, which would compute the seconds, and the
    # timestamp for each part of them, over again. Every row has a timestamp, so the default is never used.
    second = F.coalesce(epoch_seconds(F.col("tstamp")), F.lit(-1 << 62))
    points = finite_speeds(breadcrumbs).select("trip_id", "speed", second.alias("second")).join(
        levels, "trip_id").withColumn("bucket", bucket(F.col("second")))
    on = points.join(placed.withColumnRenamed("trip_no", "trip_id"), ["trip_id", "level", "bucket"]).where(
        (F.col("second") >= F.col("start")) & (F.col("second") < F.col("end")))
    stretch = ["route_number", "direction", F.col("location_id").alias("from_location_id"),
               F.col("next_location_id").alias("to_location_id")]
    # Bring each pass down to one row before the passes of a stretch meet.
    passes = on.groupBy(*stretch, "page_date", "trip_id", "day_type", "arrive_time", "leave_time", "next_arrive_time").agg(
        F.count(F.lit(1)).alias("points"), F.sum("speed").alias("speeds"))
    return passes.groupBy("route_number", "direction", "from_location_id", "to_location_id").agg(
        F.count(F.lit(1)).alias("passes"), F.sum("points").alias("points"),
        (F.sum("speeds") / F.sum("points")).alias("mean_speed"))


def schedule_adherence(stop_rows: DataFrame, early_s: int = 60, late_s: int = 180) -> DataFrame:
    """Early and late arrivals and the mean delay per route, direction and scheduled hour."""
    visits = _visits(stop_rows, "route_number", "direction", "location_id", "stop_time", "arrive_time")
    delay = F.col("arrive_time") - F.col("stop_time")
    return visits.groupBy("route_number", "direction", F.pmod(F.floor(F.col("stop_time") / 3600), F.lit(24)).cast(
        "int").alias("hour")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(delay < -early_s).alias("early"),
        F.count_if(delay > late_s).alias("late"), F.avg(delay).alias("mean_delay_s"))


def stop_feed_reconciliation(stop_rows: DataFrame, stop_messages: DataFrame) -> DataFrame:
    """How many different trip rows the stop pages and the stop messages have of each trip, and share.

    Both sets go through one aggregation, so no trip is lost that only one feed names.
    """
    pages = stop_rows.select(
        trip_number().alias("trip_id"), cell_int("route_number").alias("route_number"),
        cell_int("vehicle_number").alias("vehicle_number"), *(
            F.col("cells").getItem(name).alias(name) for name in ("service_key", "direction")))
    stream = messages.stop_message_rows(messages.decode_stop_messages(stop_messages))
    both = pages.withColumn("page", F.lit(1)).withColumn("stream", F.lit(0)).unionByName(
        stream.select(*STOP_TRIP_FIELDS, F.lit(0).alias("page"), F.lit(1).alias("stream")))
    rows = both.na.drop().where(F.col("trip_id") > 0).groupBy(*STOP_TRIP_FIELDS).agg(
        F.max("page").alias("page"), F.max("stream").alias("stream"))
    return rows.groupBy("trip_id").agg(
        F.sum("page").alias("page_rows"), F.sum("stream").alias("stream_rows"),
        F.sum(F.col("page") * F.col("stream")).alias("shared_rows"))
