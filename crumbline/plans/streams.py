"""Named streaming queries over a folder of input tables.

Each function starts a Structured Streaming query on a message table of ``root`` read
as a stream, runs it until the data present is processed (``availableNow``), and
returns the table it maintains. Tables and checkpoints lie in ``folder``; a later call with
the same one goes on where the last stopped. By default each call starts a new folder under
the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.schemas import BREADCRUMB_COLUMNS, TRIP_COLUMNS
from crumbline.session import shared_dir
from crumbline.sinks.files import is_folder, read_parquet_or_empty
from crumbline.sources import roster
from crumbline.sources.tables import read_table, table_path
from crumbline.streaming import positions
from crumbline.streaming.archive import archive_new_messages, read_archive
from crumbline.streaming.breadcrumbs import BreadcrumbStreamLoad
from crumbline.streaming.sources import parquet_message_stream
from crumbline.streaming.stops import StopStreamLoad

POSITIONS_DDL = "vehicle_id bigint, last_ts timestamp_ntz, latitude double, longitude double, trip_id bigint"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a streaming query, under the shared folder."""
    return f"{shared_dir(spark)}/stream-runs/{name}-{uuid.uuid4().hex}"


def table_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A message table of ``root``, one Parquet file or a folder of them, read as a stream."""
    if is_folder(spark, path := table_path(root, table)):
        return parquet_message_stream(spark, path)
    return parquet_message_stream(spark, root, f"{table}.parquet")


def run_until_idle(writer, checkpoint: str) -> None:
    """Run a configured stream writer over the data present, then stop."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _crumb_loader(spark: SparkSession, root: str, folder: str, *keep: str) -> BreadcrumbStreamLoad:
    return BreadcrumbStreamLoad(
        spark, f"{folder}/tables", roster.roster_ids(read_table(spark, root, "fleet_roster")),
        read_table(spark, root, "trip_store"), keep)


def _load_crumbs(spark: SparkSession, root: str, name: str, folder: str | None, *keep: str) -> BreadcrumbStreamLoad:
    folder = folder or run_folder(spark, name)
    loader = _crumb_loader(spark, root, folder, *keep)
    stream = table_stream(spark, root, "crumb_messages")
    run_until_idle(stream.writeStream.foreachBatch(loader.process), f"{folder}/checkpoint")
    return loader


def breadcrumb_stream_load(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Final breadcrumb rows of the continuous load of the breadcrumb stream."""
    return _load_crumbs(spark, root, "breadcrumbs", folder).breadcrumbs().select(*BREADCRUMB_COLUMNS)


def trip_summary_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per-trip summaries kept current by the breadcrumb stream."""
    return _load_crumbs(spark, root, "trip-summaries", folder, "summaries").trip_summaries()


def windowed_cell_speed_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Mean speed per grid cell and fifteen-minute window, kept current by the stream."""
    return _load_crumbs(spark, root, "cell-windows", folder, "windows").cell_windows()


def stream_reject_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Counts of valid, rejected and undecodable breadcrumb messages on the stream."""
    folder = folder or run_folder(spark, "reject-counts")
    loader = _crumb_loader(spark, root, folder)

    def process(batch: DataFrame, batch_id: int) -> None:
        loader.check(batch, batch_id)

    stream = table_stream(spark, root, "crumb_messages")
    run_until_idle(stream.writeStream.foreachBatch(process), f"{folder}/checkpoint")
    return loader.reject_counts()


def _archive(spark: SparkSession, root: str, table: str, folder: str | None) -> DataFrame:
    folder = folder or run_folder(spark, f"{table}-archive")
    archive = f"{folder}/archive"

    def process(batch: DataFrame, batch_id: int) -> None:
        archive_new_messages(spark, batch, archive, batch_id)

    stream = table_stream(spark, root, table)
    run_until_idle(stream.writeStream.foreachBatch(process), f"{folder}/checkpoint")
    return read_archive(spark, archive)


def breadcrumb_daily_archive(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every raw breadcrumb message once, stored by arrival day."""
    return _archive(spark, root, "crumb_messages", folder)


def stop_daily_archive(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every raw stop-event message once, stored by arrival day."""
    return _archive(spark, root, "stop_messages", folder)


def stop_stream_load(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The trip table after the continuous stop-event load."""
    folder = folder or run_folder(spark, "stops")
    loader = StopStreamLoad(spark, f"{folder}/tables", read_table(spark, root, "trip_store"))
    stream = table_stream(spark, root, "stop_messages")
    run_until_idle(stream.writeStream.foreachBatch(loader.process), f"{folder}/checkpoint")
    return loader.trips().select(*TRIP_COLUMNS)


def vehicle_position_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Latest valid position per vehicle, kept in streaming state."""
    folder = folder or run_folder(spark, "positions")
    out = f"{folder}/positions"
    ids = roster.roster_ids(read_table(spark, root, "fleet_roster"))
    stream = table_stream(spark, root, "crumb_messages")
    latest = positions.latest_positions(stream, ids)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole state: one row per vehicle of the fleet.
        positions.flatten(batch).write.mode("overwrite").parquet(out)

    run_until_idle(latest.writeStream.outputMode("complete").foreachBatch(process),
                   f"{folder}/checkpoint")
    return read_parquet_or_empty(spark, out, POSITIONS_DDL).select(
        "vehicle_id", "last_ts", "latitude", "longitude", F.col("trip_id"))
