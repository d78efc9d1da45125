"""Streaming loads end equal to the batch computation, across batches and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from common import data_dir
from pyspark.sql import functions as F

from crumbline.operators import reports, speed, validation
from crumbline.plans import streams
from crumbline.plans.inputs import Inputs
from crumbline.plans.streams import run_until_idle
from crumbline.schemas import BREADCRUMB_COLUMNS, TRIP_COLUMNS
from crumbline.sources import crumbs, roster
from crumbline.sources.tables import read_table
from crumbline.streaming import positions
from crumbline.streaming.archive import archive_new_messages, read_archive
from crumbline.streaming.breadcrumbs import BreadcrumbStreamLoad, with_window
from crumbline.streaming.sources import parquet_message_stream


def split_messages(root: str, table: str, folder: str, parts: int) -> list[str]:
    """Write a message table as ``parts`` files, newest publish times first.

    Later files then hold earlier events, and redelivered copies end up in different
    files, so the stream sees late points and repeats across micro-batches.
    """
    data = pq.read_table(f"{root}/{table}.parquet").to_pandas()
    data = data.sort_values(["publish_time", "msg_id"], ascending=False).reset_index(drop=True)
    os.makedirs(folder, exist_ok=True)
    names = []
    for i in range(parts):
        chunk = data.iloc[i::parts]
        name = f"{folder}/part-{i:03d}.parquet"
        chunk.to_parquet(name, index=False)
        names.append(name)
    return names


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _stream(spark, folder, loader, checkpoint, files_per_batch=1):
    stream = parquet_message_stream(spark, folder, "*.parquet", files_per_batch)
    run_until_idle(stream.writeStream.foreachBatch(loader.process), checkpoint)


def test_breadcrumb_stream_equals_batch_after_restart(spark, scratch_dir):
    root = data_dir("odd")
    inbox = f"{scratch_dir}/inbox"
    files = split_messages(root, "crumb_messages", f"{scratch_dir}/all", 4)
    os.makedirs(inbox)
    ids = roster.roster_ids(read_table(spark, root, "fleet_roster"))
    loader = BreadcrumbStreamLoad(spark, f"{scratch_dir}/tables", ids,
                                  read_table(spark, root, "trip_store"))
    checkpoint = f"{scratch_dir}/checkpoint"
    # First run sees half of the files, the restarted query the rest.
    for name in files[:2]:
        os.link(name, f"{inbox}/{os.path.basename(name)}")
    _stream(spark, inbox, loader, checkpoint)
    for name in files[2:]:
        os.link(name, f"{inbox}/{os.path.basename(name)}")
    _stream(spark, inbox, loader, checkpoint)

    batch = Inputs(spark, root, use_files=False)
    assert _rows(loader.breadcrumbs(), BREADCRUMB_COLUMNS) == _rows(
        batch.breadcrumbs, BREADCRUMB_COLUMNS)

    expected_trips = batch.stored_trips.select(*TRIP_COLUMNS).unionByName(
        speed.placeholder_trips(batch.valid, batch.stored_trips))
    assert _rows(loader.trips(), TRIP_COLUMNS) == _rows(expected_trips, TRIP_COLUMNS)

    summary_cols = ["trip_id", "points", "first_ts", "last_ts", "duration_s",
                    "infinite_points", "negative_points"]
    assert _rows(loader.trip_summaries(), summary_cols) == _rows(
        reports.trip_summary(batch.breadcrumbs), summary_cols)

    counts = {r["outcome"]: r["records"] for r in loader.reject_counts().collect()}
    expected = {r["outcome"]: r["records"]
                for r in validation.outcome_counts(batch.checked).collect()}
    undecodable = crumbs.undecodable_crumb_messages(
        read_table(spark, root, "crumb_messages")).count()
    if undecodable:
        expected["undecodable"] = undecodable
    assert counts == expected


def test_archive_keeps_each_message_once(spark, scratch_dir):
    root = data_dir("odd")
    table = read_table(spark, root, "crumb_messages")
    archive = f"{scratch_dir}/archive"
    halves = table.randomSplit([0.5, 0.5], seed=7)
    archive_new_messages(spark, halves[0], archive, 0)
    archive_new_messages(spark, table, archive, 1)
    # Replaying batch 1 rewrites its own partitions only.
    archive_new_messages(spark, table, archive, 1)
    got = read_archive(spark, archive)
    assert got.count() == table.select("msg_id").distinct().count()
    assert got.select("msg_id").distinct().count() == got.count()


def test_vehicle_positions_stream_equals_batch(spark, scratch_dir):
    root = data_dir("odd")
    split_messages(root, "crumb_messages", f"{scratch_dir}/inbox", 3)
    ids = roster.roster_ids(read_table(spark, root, "fleet_roster"))
    out = f"{scratch_dir}/positions"
    stream = parquet_message_stream(spark, f"{scratch_dir}/inbox", "*.parquet", 1)

    def process(batch, batch_id):
        positions.flatten(batch).write.mode("overwrite").parquet(out)

    run_until_idle(positions.latest_positions(stream, ids).writeStream
                   .outputMode("complete").foreachBatch(process), f"{scratch_dir}/ckpt")
    batch = Inputs(spark, root, use_files=False)
    cols = ["vehicle_id", "last_ts", "latitude", "longitude", "trip_id"]
    assert _rows(spark.read.parquet(out), cols) == _rows(
        reports.vehicle_latest_position(batch.valid), cols)


def test_windowed_cells_match_final_rows(spark, scratch_dir):
    root = data_dir("odd")
    split_messages(root, "crumb_messages", f"{scratch_dir}/inbox", 3)
    ids = roster.roster_ids(read_table(spark, root, "fleet_roster"))
    loader = BreadcrumbStreamLoad(spark, f"{scratch_dir}/tables", ids,
                                  read_table(spark, root, "trip_store"))
    _stream(spark, f"{scratch_dir}/inbox", loader, f"{scratch_dir}/checkpoint")
    final = reports.finite_speeds(Inputs(spark, root, use_files=False).breadcrumbs)
    expected = with_window(final).groupBy("window_start", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("points"), F.round(F.avg("speed"), 9).alias("mean_speed"))
    got = loader.cell_windows().withColumn("mean_speed", F.round("mean_speed", 9))
    cols = ["window_start", "cell_x", "cell_y", "points", "mean_speed"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_streams_read_a_table_of_part_files(spark, scratch_dir):
    """The same rows come from one Parquet file and from a folder of them; no message, no failure."""
    root, single = f"{scratch_dir}/parts", data_dir("sf0.001")
    messages = spark.read.parquet(f"{single}/crumb_messages.parquet")
    messages.repartition(3).write.parquet(f"{root}/crumb_messages.parquet")
    whole = streams.breadcrumb_daily_archive(spark, single)
    assert streams.breadcrumb_daily_archive(spark, root).exceptAll(whole).count() == 0
    assert streams.breadcrumb_daily_archive(spark, root).count() == whole.count()
    messages.limit(0).write.parquet(f"{scratch_dir}/none/crumb_messages.parquet")
    assert streams.table_stream(spark, f"{scratch_dir}/none", "crumb_messages").isStreaming


STREAMS = ["breadcrumb_stream_load", "trip_summary_stream", "windowed_cell_speed_stream", "stream_reject_counts",
           "breadcrumb_daily_archive", "stop_daily_archive", "vehicle_position_stream", "stop_stream_load"]


def test_streams_run_on_empty_tables_and_go_on_in_their_folder(spark, scratch_dir):
    """No message gives no row; messages that arrive later are all there after the next call."""
    root, full = f"{scratch_dir}/tables", data_dir("sf0.001")
    for table in ("crumb_messages", "stop_messages"):
        spark.read.parquet(f"{full}/{table}.parquet").limit(0).write.parquet(f"{root}/{table}.parquet")
    for table in ("fleet_roster", "trip_store"):
        spark.read.parquet(f"{full}/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
    stored = spark.read.parquet(f"{full}/trip_store.parquet").count()
    for name in STREAMS:
        found = getattr(streams, name)(spark, root, f"{scratch_dir}/{name}")
        assert found.count() == (stored if name == "stop_stream_load" else 0), name
    for table in ("crumb_messages", "stop_messages"):
        spark.read.parquet(f"{full}/{table}.parquet").write.mode("append").parquet(f"{root}/{table}.parquet")
    for name in STREAMS[2:]:
        found = getattr(streams, name)(spark, root, f"{scratch_dir}/{name}")
        assert sorted(map(str, found.collect())) == sorted(map(str, getattr(streams, name)(spark, full).collect())), name
