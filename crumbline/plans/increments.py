"""Loads that build on each other: each adds its records to tables that earlier loads left.

Tables under ``root``, every one with a partition for each load:

- ``records``: the valid records of each load, by service day;
- ``trip``: each trip that the load has records of and the first trip table lacks, with its earliest
  vehicle in the load, and whether earlier loads knew it;
- ``breadcrumb``: rows that the load added or removed, by service day, with their number in ``change``,
  below 0 for removed ones. The current rows are what all loads' changes leave. So a trip id that spans
  every day, whose speeds each load corrects in places, does not make each load write every day anew;
- ``loads``: one row of counts for each finished load, written last.

A load reads only what earlier loads wrote and replaces its own partitions. One that failed midway can
so be repeated, and a finished one is left as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.operators import increment
from crumbline.schemas import (
    CRUMB_FIELDS,
    PLACEHOLDER_DIRECTION,
    PLACEHOLDER_ROUTE,
    PLACEHOLDER_SERVICE_KEY,
    TRIP_COLUMNS,
)
from crumbline.session import freed_shuffles
from crumbline.sinks.files import dynamic_overwrite, path_exists

ROWS = "tstamp timestamp_ntz, latitude double, longitude double, speed double, trip_id bigint"
SCHEMAS = {
    "records": "EVENT_NO_TRIP bigint, EVENT_NO_STOP bigint, OPD_DATE string, VEHICLE_ID bigint, METERS bigint, "
               "ACT_TIME bigint, GPS_LONGITUDE double, GPS_LATITUDE double, GPS_SATELLITES double, GPS_HDOP double, "
               "service_date date, load_id int",
    "trip": "trip_id bigint, first struct<ACT_TIME: bigint, METERS: bigint, VEHICLE_ID: bigint>, known boolean, "
            "load_id int",
    "breadcrumb": f"{ROWS}, change bigint, service_date date, load_id int",
    "loads": "records bigint, rows_added bigint, rows_removed bigint, rows_total bigint, trips_inserted bigint, "
             "load_id int",
}


class IncrementalTables:
    """The ``breadcrumb`` and ``trip`` tables that numbered loads keep under ``root``.

    ``trips`` is the trip table that the loads find; it is never changed.
    """

    def __init__(self, spark: SparkSession, root: str, trips: DataFrame):
        self.spark, self.root, self.first_trips = spark, root.rstrip("/"), trips.select(*TRIP_COLUMNS)

    def _read(self, name: str, before: int | None = None) -> DataFrame:
        """A table as the loads before number ``before`` left it."""
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], SCHEMAS[name])
        table = self.spark.read.schema(SCHEMAS[name]).parquet(path)
        return table if before is None else table.where(F.col("load_id") < before)

    def _write(self, rows: DataFrame, name: str, load_id: int, by: tuple[str, ...] = ()) -> DataFrame:
        """Write the load's part of a table and return it as stored."""
        with freed_shuffles(self.spark):
            dynamic_overwrite(rows.withColumn("load_id", F.lit(load_id)), f"{self.root}/{name}", ["load_id", *by])
        return self._read(name).where(F.col("load_id") == load_id)

    def breadcrumbs(self) -> DataFrame:
        """The current breadcrumb rows, with ``service_date``."""
        return increment.apply_changes(self._read("breadcrumb"))

    def trips(self) -> DataFrame:
        """The current trip table. A trip that only breadcrumbs name has the vehicle of its earliest
        record in all loads."""
        firsts = self._read("trip").groupBy("trip_id").agg(F.min("first").alias("first"))
        return self.first_trips.unionByName(firsts.select(
            "trip_id", F.lit(PLACEHOLDER_ROUTE).cast("long").alias("route_id"), F.col("first.VEHICLE_ID").alias("vehicle_id"),
            F.lit(PLACEHOLDER_SERVICE_KEY).alias("service_key"), F.lit(PLACEHOLDER_DIRECTION).alias("direction")))

    def _trip_log(self, load_id: int, records: DataFrame) -> DataFrame:
        known = self._read("trip", load_id).select("trip_id").distinct().withColumn("known", F.lit(True))
        firsts = records.groupBy(F.col("EVENT_NO_TRIP").alias("trip_id")).agg(
            F.min(F.struct("ACT_TIME", "METERS", "VEHICLE_ID")).alias("first"))
        return firsts.join(self.first_trips.select("trip_id"), "trip_id", "left_anti").join(
            known, "trip_id", "left").select("trip_id", "first", F.coalesce("known", F.lit(False)).alias("known"))

    def loads(self) -> DataFrame:
        """The counts of all finished loads."""
        return self._read("loads")

    def changes(self, load_id: int) -> DataFrame:
        """Breadcrumb rows that a load added or removed."""
        return self._read("breadcrumb").where(F.col("load_id") == load_id)

    def add(self, load_id: int, records: DataFrame) -> None:
        """Add valid ``records`` as load ``load_id``; loads are added in order of their numbers."""
        if not self.loads().where(F.col("load_id") == load_id).isEmpty():
            return
        new = self._write(records.select(*CRUMB_FIELDS, "service_date"), "records", load_id, ("service_date",))
        trips = self._write(self._trip_log(load_id, new), "trip", load_id).where(~F.col("known"))
        changes = self._write(increment.row_changes(self._read("records", load_id), new), "breadcrumb", load_id,
                              ("service_date",))
        change = F.col("change")
        counts = changes.agg(F.coalesce(F.sum(F.greatest(change, F.lit(0))), F.lit(0)).alias("rows_added"),
                             F.coalesce(F.sum(F.greatest(-change, F.lit(0))), F.lit(0)).alias("rows_removed"))
        for name, table in (("records", new), ("trips_inserted", trips)):
            counts = counts.join(table.agg(F.count(F.lit(1)).alias(name)))
        counts = counts.join(self._read("breadcrumb").agg(F.coalesce(F.sum(change), F.lit(0)).alias("rows_total")))
        self._write(counts, "loads", load_id)


def load_by_arrival(spark: SparkSession, root: str, records: DataFrame, trips: DataFrame) -> IncrementalTables:
    """Add valid records with their ``arrived`` date to the tables under ``root``, one load for each date.

    Dates that are already loaded change nothing.
    """
    tables = IncrementalTables(spark, root, trips)
    number = F.date_format("arrived", "yyyyMMdd").cast("int")
    for row in records.select(number.alias("load_id")).distinct().orderBy("load_id").collect():
        tables.add(row["load_id"], records.where(number == row["load_id"]))
    return tables
