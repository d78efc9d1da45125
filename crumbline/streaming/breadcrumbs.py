"""Continuous breadcrumb load that stays equal to a batch load of everything received.

Each micro-batch

1. archives its new messages (exactly once, see :mod:`crumbline.streaming.archive`);
2. quarantines undecodable payloads and counts the outcomes of the data rules;
3. adds its valid records to the tables as one load (see :mod:`crumbline.plans.increments`), which
   changes only the rows whose speed the new points affect and rewrites only those rows' service days;
4. brings the per-trip summaries and heat-map windows with changed rows up to date.

Every write is keyed by the batch id, so a batch replayed after a failure rewrites the same partitions.
Summaries and windows are logs: the current value of a key is the one of the last batch that changed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.functions.geo import grid_cell
from crumbline.functions.times import seconds_between, service_date
from crumbline.operators import reports, validation
from crumbline.operators.joins import broadcast_if_small
from crumbline.plans.increments import IncrementalTables
from crumbline.schemas import CRUMB_FIELDS
from crumbline.sinks.files import dynamic_overwrite, read_parquet_or_empty
from crumbline.sources import crumbs
from crumbline.streaming.archive import ARCHIVE_DDL, archive_new_messages

WINDOW_MINUTES = 15
WINDOW_KEYS = ("window_start", "cell_x", "cell_y")
LOGS = {
    "outcomes": "outcome string, records bigint, batch_id int",
    "summaries": "trip_id bigint, points bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, duration_s bigint, "
                 "mean_speed double, max_speed double, infinite_points bigint, negative_points bigint, batch_id int",
    "windows": "window_start timestamp_ntz, cell_x bigint, cell_y bigint, points bigint, mean_speed double, "
               "batch_id int",
}


class BreadcrumbStreamLoad:
    """The ``foreachBatch`` logic of the breadcrumb stream.

    ``keep`` names what is kept current beside the tables: ``summaries``, ``windows``, both or neither.
    """

    def __init__(self, spark: SparkSession, tables_root: str, roster_ids: DataFrame,
                 stored_trips: DataFrame, keep: tuple[str, ...] = ("summaries", "windows")):
        self.spark, self.root = spark, tables_root.rstrip("/")
        self.roster_ids, self.keep = roster_ids, keep
        self.tables = IncrementalTables(spark, f"{self.root}/tables", stored_trips)

    # Readers of the current state ---------------------------------------------

    def breadcrumbs(self) -> DataFrame:
        """Current breadcrumb rows, with ``service_date``."""
        return self.tables.breadcrumbs()

    def trips(self) -> DataFrame:
        """Stored trips plus the placeholders of breadcrumb trips absent from them."""
        return self.tables.trips()

    def _log(self, name: str) -> DataFrame:
        return read_parquet_or_empty(self.spark, f"{self.root}/{name}", LOGS[name])

    def _current(self, name: str, *keys: str) -> DataFrame:
        """Rows of the last batch that wrote each key, without those that became empty."""
        log = self._log(name)
        last = log.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
        return log.join(last, [*keys, "batch_id"], "left_semi").where(F.col("points") > 0).drop("batch_id")

    def trip_summaries(self) -> DataFrame:
        return self._current("summaries", "trip_id")

    def cell_windows(self) -> DataFrame:
        return self._current("windows", *WINDOW_KEYS)

    def reject_counts(self) -> DataFrame:
        return self._log("outcomes").groupBy("outcome").agg(F.sum("records").cast("bigint").alias("records"))

    # The micro-batch ----------------------------------------------------------

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write the batch's part of a table and return it as stored."""
        rows = rows.withColumn("batch_id", F.lit(batch_id))
        dynamic_overwrite(rows, f"{self.root}/{name}", ["batch_id"])
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{name}").where(F.col("batch_id") == batch_id)

    def check(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Archive the batch's new messages, count their outcomes and return the checked records."""
        new = archive_new_messages(self.spark, batch, f"{self.root}/archive", batch_id)
        decoded = crumbs.decode_distinct_messages(new)
        checked = validation.validate(decoded, self.roster_ids).withColumn(
            "reject_reason", F.when(F.col("decodable"), F.col("reject_reason")).otherwise("undecodable"))
        checked = self._write(checked, "checked", batch_id)
        self._write(validation.outcome_counts(checked), "outcomes", batch_id)
        return checked

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Bring all tables up to date with one micro-batch."""
        checked = self.check(batch, batch_id)
        # Sent to the archived messages, the few ids keep all payloads from being moved.
        undecodable = broadcast_if_small(checked.where(~F.col("decodable")).select("msg_id"))
        archived = self.spark.read.schema(f"{ARCHIVE_DDL}, batch_id int").parquet(f"{self.root}/archive").where(
            F.col("batch_id") == batch_id)
        self._write(archived.join(undecodable, "msg_id", "left_semi"), "quarantine", batch_id)
        self.tables.add(batch_id, validation.valid_records(checked).select(
            *CRUMB_FIELDS, service_date(F.col("OPD_DATE")).alias("service_date")))
        changes = self.tables.changes(batch_id)
        if "summaries" in self.keep:
            # Sent to the rows, the few trip ids and days keep all stored rows from being moved.
            trips = broadcast_if_small(changes.select("trip_id").distinct())
            summaries = reports.trip_summary(self.breadcrumbs().join(trips, "trip_id", "left_semi"))
            self._write(trips.join(summaries, "trip_id", "left").fillna(0, ["points"]), "summaries", batch_id)
        if "windows" in self.keep:
            self._write(self._changed_windows(changes), "windows", batch_id)

    def _changed_windows(self, changes: DataFrame) -> DataFrame:
        """Heat-map windows that hold a changed row, computed anew."""
        touched = with_window(reports.finite_speeds(changes)).select("window_date", *WINDOW_KEYS).distinct()
        # A row lies on its service day or the next one, so a window has rows of two service days.
        days = touched.select(F.explode(F.array("window_date", F.date_sub("window_date", 1))).alias(
            "service_date")).distinct()
        rows = with_window(reports.finite_speeds(self.breadcrumbs().join(F.broadcast(days), "service_date", "left_semi")))
        found = rows.groupBy(*WINDOW_KEYS).agg(F.count(F.lit(1)).alias("points"), F.avg("speed").alias("mean_speed"))
        return touched.drop("window_date").join(found, list(WINDOW_KEYS), "left").fillna(0, ["points"])


def with_window(rows: DataFrame) -> DataFrame:
    """Add the 15-minute window start (from midnight), its date and the grid cell."""
    seconds = WINDOW_MINUTES * 60
    day = F.to_date("tstamp")
    offset = seconds_between(day.cast("timestamp_ntz"), F.col("tstamp"))
    start = F.timestamp_add("SECOND", F.floor(offset / seconds) * seconds,
                            day.cast("timestamp_ntz"))
    return rows.withColumns({
        "window_start": start,
        "window_date": day,
        "cell_x": grid_cell(F.col("longitude")),
        "cell_y": grid_cell(F.col("latitude")),
    })
