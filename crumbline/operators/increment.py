"""What new records change in the ``breadcrumb`` table.

A point's speed depends on the point before it in its trip, and the first point's on the second. A new
point therefore changes only its own second, the trip's next second and the trip's first one. These few
seconds, with their neighbours, are computed once without and once with the new records; the difference
is what the table loses and gains. The rest of a trip is not read beyond its keys, so that a trip id
which spans every day, such as the not-in-service id, costs no more than its changes. Trips without
earlier records have nothing to compare: all their rows are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbline.functions.times import event_timestamp, service_date
from crumbline.operators.joins import broadcast_if_small
from crumbline.operators.speed import SECOND, TRIP, breadcrumb_rows, point_speeds
from crumbline.schemas import BREADCRUMB_COLUMNS, CRUMB_FIELDS


def affected_seconds(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Seconds of trips that the comparison needs: ``changed`` ones, whose points may get another
    speed, and their neighbours.

    The window of a trip has one row a second, at most 172,800, however many points it has.
    """
    keys = [TRIP, SECOND]
    seconds = stored.select(*keys, F.lit(False).alias("new")).unionByName(
        new.select(*keys, F.lit(True).alias("new"))).groupBy(*keys).agg(
        F.max("new").alias("gains"), F.max(~F.col("new")).alias("held"))
    trip = Window.partitionBy(TRIP).orderBy(SECOND)
    held_before = F.max("held").over(trip.rowsBetween(Window.unboundedPreceding, -1))
    # The first second of the trip, with the new records or without them.
    start = F.lag(SECOND).over(trip).isNull() | (F.col("held") & ~F.coalesce(held_before, F.lit(False)))
    marked = seconds.select(*keys, "gains", start.alias("start"), F.lag("gains", 1, False).over(trip).alias("after"))
    changed = F.col("gains") | F.col("after") | F.col("start")
    return marked.select(*keys, "start", changed.alias("changed")).select(
        *keys, "changed", (F.col("changed") | F.lead("changed", 1, False).over(trip)
                           | F.lag("start", 1, False).over(trip)).alias("needed")).where("needed").drop("needed")


def row_changes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Breadcrumb rows that the table gains (``change`` above 0) or loses (below 0) by ``new`` records.

    Both inputs are valid records; ``stored`` are those that the table was made from. Columns:
    ``service_date``, the breadcrumb columns and ``change``, the number of such rows.
    """
    columns = ["service_date", *BREADCRUMB_COLUMNS]
    # Only trips with both stored and new records are compared. Their ids are few beside the records,
    # so that the stored records of all other trips stay where they are.
    touched = broadcast_if_small(new.select(TRIP).distinct())
    earlier = stored.select(*CRUMB_FIELDS).join(touched, TRIP, "left_semi")
    grown = broadcast_if_small(earlier.select(TRIP).distinct())
    first = breadcrumb_rows(new.select(*CRUMB_FIELDS).join(grown, TRIP, "left_anti"), with_service_date=True)
    compared = _compared_rows(earlier, new.select(*CRUMB_FIELDS).join(grown, TRIP, "left_semi"))
    return first.select(*columns, F.lit(1).cast("long").alias("change")).unionByName(compared)


def _compared_rows(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """The changes of trips that have ``earlier`` records. Equal rows come once, with their number."""
    seconds = affected_seconds(earlier, new)
    # Version 0 is the table as it was, version 1 as it will be.
    old = earlier.join(seconds, [TRIP, SECOND]).withColumn("version", F.explode(F.array(F.lit(0), F.lit(1))))
    added = new.withColumns({"changed": F.lit(True), "version": F.lit(1)})
    rows = point_speeds(old.unionByName(added), extra_keys=("version",)).where(
        F.col("changed") & F.col("speed").isNotNull()).select(
        service_date(F.col("OPD_DATE")).alias("service_date"),
        event_timestamp(F.col("OPD_DATE"), F.col(SECOND)).alias("tstamp"),
        F.col("GPS_LATITUDE").alias("latitude"), F.col("GPS_LONGITUDE").alias("longitude"), "speed",
        F.col(TRIP).alias("trip_id"), (2 * F.col("version") - 1).alias("change"))
    return rows.groupBy("service_date", *BREADCRUMB_COLUMNS).agg(
        F.sum("change").alias("change")).where(F.col("change") != 0)


def apply_changes(changes: DataFrame) -> DataFrame:
    """The rows that all ``changes`` of a table leave; equal rows are separate rows.

    Only trips that lost a row are put together; the rows of others are read as they lie.
    """
    columns = ["service_date", *BREADCRUMB_COLUMNS]
    corrected = broadcast_if_small(changes.where(F.col("change") < 0).select("trip_id").distinct())
    total = changes.join(corrected, "trip_id", "left_semi").groupBy(*columns).agg(F.sum("change").alias("change"))
    rows = changes.join(corrected, "trip_id", "left_anti").select(*columns, "change").unionByName(total)
    return rows.where(F.col("change") > 0).select(
        *columns, F.explode(F.array_repeat(F.lit(1), F.col("change").cast("int"))).alias("_copy")).drop("_copy")
