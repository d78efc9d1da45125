"""Trip rows from stop events, and the insert-only ``trip`` table load.

Cleaning follows the order the loads have always used, because the order changes the
result: per page distinct rows, then (per day directory) rows with a missing or
non-integer id are dropped, then every row of a trip id that still has more than one
row is dropped as ambiguous, then the not-in-service id -1 is dropped, and finally the
service key and direction are decoded. Day directories load in name order and a trip
id already in the table is never replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.functions.decode import decode_direction, decode_service_key
from crumbline.schemas import STOP_TRIP_FIELDS, TRIP_COLUMNS

NOT_IN_SERVICE_TRIP = -1


def page_trip_rows(stop_rows: DataFrame) -> DataFrame:
    """Distinct five-column trip rows of each page, as text.

    Columns: ``page_id, day_dir`` and ``trip_id, route_number, vehicle_number,
    service_key, direction``.
    """
    cells = F.col("cells")
    return stop_rows.select(
        "page_id",
        "day_dir",
        F.col("trip_id"),
        *[cells.getItem(name).alias(name) for name in STOP_TRIP_FIELDS[1:]],
    ).distinct()


def typed_day_rows(page_rows: DataFrame) -> DataFrame:
    """Page trip rows without a missing value whose trip, route and vehicle are integers, with those
    typed."""
    typed = page_rows.select(
        "page_id",
        "day_dir",
        F.col("trip_id").try_cast("bigint").alias("trip_id"),
        F.col("route_number").try_cast("bigint").alias("route_number"),
        F.col("vehicle_number").try_cast("bigint").alias("vehicle_number"),
        "service_key",
        "direction",
    )
    return typed.na.drop(subset=list(STOP_TRIP_FIELDS))


def trip_conflicts(stop_rows: DataFrame) -> DataFrame:
    """Trip ids of a day directory that have more than one row after per-page cleaning.

    Columns ``day_dir, trip_id, rows, pages``: ``rows`` counts the rows (the same row
    on two pages counts twice) and ``pages`` the distinct pages they come from. These
    are exactly the trips dropped as ambiguous, -1 included.
    """
    rows = typed_day_rows(page_trip_rows(stop_rows))
    return (
        rows.groupBy("day_dir", "trip_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("page_id").alias("pages"))
        .where(F.col("rows") > 1)
    )


def decoded_trip_columns() -> list:
    """The ``trip`` columns of a typed stop trip row, decoded."""
    return [
        F.col("trip_id"),
        F.col("route_number").alias("route_id"),
        F.col("vehicle_number").alias("vehicle_id"),
        decode_service_key(F.col("service_key")).alias("service_key"),
        decode_direction(F.col("direction")).alias("direction"),
    ]


def day_trip_rows(stop_rows: DataFrame) -> DataFrame:
    """Cleaned and decoded trip rows of each day directory: ``day_dir`` plus the trip columns.

    The not-in-service id is removed before the ambiguity count; that id is dropped
    whatever its count, and removing it first keeps its many rows out of the count's
    shuffle. The count takes each id's row along, so the pages are read once.
    """
    rows = typed_day_rows(page_trip_rows(stop_rows))
    fields = [name for name in STOP_TRIP_FIELDS if name != "trip_id"]
    single = rows.where(F.col("trip_id") != NOT_IN_SERVICE_TRIP).groupBy("day_dir", "trip_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*fields)).alias("row")).where(F.col("n") == 1)
    return single.select("day_dir", "trip_id", "row.*").select("day_dir", *decoded_trip_columns())


def stop_trip_candidates(stop_rows: DataFrame) -> DataFrame:
    """One candidate ``trip`` row per trip id: the row of the earliest day directory."""
    rows = day_trip_rows(stop_rows)
    first = rows.groupBy("trip_id").agg(
        F.min_by(F.struct(*[c for c in TRIP_COLUMNS if c != "trip_id"]), F.col("day_dir"))
        .alias("row")
    )
    return first.select("trip_id", "row.*")


def insert_absent_trips(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """The ``trip`` table after inserting candidates whose id is not stored yet.

    Stored rows are never changed: the first writer of an id wins.
    """
    new = candidates.join(stored.select("trip_id"), "trip_id", "left_anti")
    return stored.select(*TRIP_COLUMNS).unionByName(new.select(*TRIP_COLUMNS))


def repair_placeholders(trips: DataFrame, candidates: DataFrame) -> DataFrame:
    """Replace placeholder rows (route -1) by the stop-event candidate of their id.

    Every other row, and every placeholder without a candidate, stays as it is. Output
    has the ``trip`` columns plus ``repaired`` (boolean).
    """
    cand = candidates.select(
        "trip_id", *[F.col(c).alias(f"_c_{c}") for c in TRIP_COLUMNS if c != "trip_id"]
    )
    joined = trips.join(cand, "trip_id", "left")
    repaired = (F.col("route_id") == -1) & F.col("_c_route_id").isNotNull()
    out = [F.col("trip_id")]
    for c in TRIP_COLUMNS[1:]:
        out.append(F.when(repaired, F.col(f"_c_{c}")).otherwise(F.col(c)).alias(c))
    return joined.select(*out, F.coalesce(repaired, F.lit(False)).alias("repaired"))
