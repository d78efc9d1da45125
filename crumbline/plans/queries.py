"""Named queries over a folder of input tables.

Each function takes ``(spark, root)``, where ``root`` holds the input tables as
``<name>.parquet``, and returns a DataFrame. Optional keyword parameters set the
query's knobs; their defaults are the standard report settings.

Loads and exports write their tables and files to ``folder`` and return what they hold. By
default that is a new folder under the shared ``spark.checkpoint.dir``. Counts of what was
written are logged.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from crumbline.functions import geo
from crumbline.functions.times import service_date
from crumbline.operators import (
    clusters,
    lateness,
    redundancy,
    reports,
    speed,
    stop_matching,
    stop_reports,
    stops,
    travel_time,
    validation,
)
from crumbline.plans import increments
from crumbline.plans.inputs import Inputs
from crumbline.schemas import BREADCRUMB_COLUMNS, CRUMB_FIELDS, RAW_CRUMB_SCHEMA, TRIP_COLUMNS
from crumbline.session import settle, shared_dir, store
from crumbline.sources import crumbs, dumps, feeds, pages

LOG = logging.getLogger(__name__)

# Default map box of the speed queries: longitude and latitude bounds, inclusive.
DEFAULT_BOX = (-122.70, -122.60, 45.45, 45.55)


# Sources and validation -------------------------------------------------------

def roster_scan(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle ids of the usable roster lines."""
    return Inputs(spark, root).roster


def breadcrumb_json_scan(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Typed raw records of the fetched ``.json`` breadcrumb files.

    The paths of unreadable files go to ``folder`` as a table.
    """
    folder = folder or _new_folder(spark, "file-scan")
    scanned = store(crumbs.scan_crumb_files(Inputs(spark, root).table("crumb_files")), f"{folder}/scanned")
    rejects = scanned.where(F.col("reject_reason").isNotNull()).select("file_path", "reject_reason")
    rejects.write.parquet(f"{folder}/rejects")
    return scanned.where(F.col("reject_reason").isNull()).select("file_path", *CRUMB_FIELDS)


def validate_breadcrumbs(spark: SparkSession, root: str) -> DataFrame:
    """Every raw record of files and messages with the first rule it fails, if any."""
    return Inputs(spark, root).checked.select(*CRUMB_FIELDS, "reject_reason")


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Record counts per outcome: ``valid`` or the first failed rule."""
    return validation.outcome_counts(Inputs(spark, root).checked)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per raw breadcrumb field, before cleaning."""
    return validation.null_profile(Inputs(spark, root).raw_records)


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _log_counts(what: str, counts: DataFrame) -> None:
    """Log a total and the number of groups of a table of counts, whose last column counts."""
    total = counts.agg(F.count(F.lit(1)).alias("groups"), F.sum(counts.columns[-1]).alias("total")).first()
    LOG.info("%s: %d in %d groups", what, total["total"] or 0, total["groups"])


# Loads ------------------------------------------------------------------------


def stop_page_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Stop pages that cannot be read as headed tables, with the reason."""
    return Inputs(spark, root).page_rejects


def stop_event_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every stop row of every accepted stop page."""
    return Inputs(spark, root).stop_rows


def trips_from_breadcrumbs(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder trips for breadcrumb trip ids the stop-event load did not provide."""
    return Inputs(spark, root, share_records=True).placeholder_trips.select(*TRIP_COLUMNS)


def trip_table_build(spark: SparkSession, root: str) -> DataFrame:
    """The ``trip`` table after all batch loads."""
    return Inputs(spark, root, share_records=True).trips.select(*TRIP_COLUMNS)


# Map queries ------------------------------------------------------------------

def in_box(box: tuple[float, float, float, float]):
    lon_min, lon_max, lat_min, lat_max = box
    return F.col("longitude").between(lon_min, lon_max) & F.col("latitude").between(
        lat_min, lat_max)


def speeds_in_area(spark: SparkSession, root: str,
                   box: tuple[float, float, float, float] = DEFAULT_BOX,
                   start: dt.datetime | None = None,
                   end: dt.datetime | None = None) -> DataFrame:
    """Longitude, latitude and speed of breadcrumb rows inside a map box.

    Speeds are computed over whole trips first; the box (and the optional
    ``[start, end)`` time bounds) only select rows afterwards.
    """
    rows = Inputs(spark, root).breadcrumbs.where(in_box(box))
    if start is not None:
        rows = rows.where(F.col("tstamp") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        rows = rows.where(F.col("tstamp") < F.lit(end).cast("timestamp_ntz"))
    return rows.select("longitude", "latitude", "speed")


def trip_trace(spark: SparkSession, root: str, route_id: int | None = None,
               direction: str | None = None, first_date: dt.date | None = None,
               last_date: dt.date | None = None) -> DataFrame:
    """Breadcrumb path with speeds of the trips of a route, ordered by trip and time.

    ``route_id`` selects the route; without it every trip found in the trip table is
    traced. ``direction`` and the inclusive date range narrow the selection.
    """
    inputs = Inputs(spark, root, share_records=True)
    chosen = inputs.trips
    if route_id is not None:
        chosen = chosen.where(F.col("route_id") == route_id)
    if direction is not None:
        chosen = chosen.where(F.col("direction") == direction)
    rows = inputs.breadcrumbs.join(chosen.select("trip_id"), "trip_id", "left_semi")
    if first_date is not None:
        rows = rows.where(F.to_date("tstamp") >= F.lit(first_date))
    if last_date is not None:
        rows = rows.where(F.to_date("tstamp") <= F.lit(last_date))
    return rows.select("trip_id", "tstamp", "longitude", "latitude", "speed").orderBy(
        "trip_id", "tstamp")


# Dumps --------------------------------------------------------------------------

def result_dump_scan(spark: SparkSession, root: str) -> DataFrame:
    """Longitude, latitude and speed rows of the saved pipe-separated dumps."""
    return dumps.result_dump_scan(Inputs(spark, root).table("speed_dumps"))


# Trip reports -------------------------------------------------------------------

def trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-trip point count, time span, speed statistics and implausible speed counts."""
    return reports.trip_summary(Inputs(spark, root).breadcrumbs)


def trip_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """First and last breadcrumb position and time of every trip."""
    return reports.trip_endpoints(Inputs(spark, root).breadcrumbs)


def implausible_speed_points(spark: SparkSession, root: str) -> DataFrame:
    """Breadcrumb rows with an infinite, negative or too high speed."""
    return reports.implausible_speed_points(Inputs(spark, root).breadcrumbs)


def trip_gps_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps of more than two minutes between consecutive breadcrumbs of a trip."""
    return reports.trip_gps_gaps(Inputs(spark, root).breadcrumbs)


def trip_dwell_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Episodes where a trip's bus stood still for at least thirty seconds."""
    return reports.trip_dwell_episodes(Inputs(spark, root).breadcrumbs)


def trip_distance_check(spark: SparkSession, root: str) -> DataFrame:
    """GPS path length against the distance counter, per trip."""
    return reports.trip_distance_check(Inputs(spark, root).valid)


def speed_grid_cells(spark: SparkSession, root: str) -> DataFrame:
    """Speed heat map: count and mean, minimum and maximum speed per grid cell."""
    return reports.speed_grid_cells(Inputs(spark, root).breadcrumbs)


def grid_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile speed per grid cell."""
    return reports.grid_speed_quantiles(Inputs(spark, root).breadcrumbs)


def distinct_vehicles_per_cell(spark: SparkSession, root: str) -> DataFrame:
    """Records and approximate distinct vehicles per grid cell."""
    return reports.distinct_vehicles_per_cell(Inputs(spark, root).valid)


def route_hourly_speed(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed per route, direction and hour of day."""
    inputs = Inputs(spark, root, share_records=True)
    return reports.route_hourly_speed(inputs.breadcrumbs, inputs.trips)


def route_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile speed per route and direction."""
    inputs = Inputs(spark, root, share_records=True)
    return reports.route_speed_quantiles(inputs.breadcrumbs, inputs.trips)


def trip_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile trip duration per route."""
    inputs = Inputs(spark, root, share_records=True)
    return reports.trip_duration_quantiles(reports.trip_summary(inputs.breadcrumbs),
                                           inputs.trips)


def fastest_trips_per_route(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Top ``k`` trips per route by mean speed."""
    inputs = Inputs(spark, root, share_records=True)
    return reports.fastest_trips_per_route(reports.trip_summary(inputs.breadcrumbs),
                                           inputs.trips, k)


def daily_service_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips run, vehicles used and breadcrumbs recorded per service day and route."""
    inputs = Inputs(spark, root, share_records=True)
    return reports.daily_service_summary(reports.trip_summary(inputs.breadcrumbs),
                                         inputs.trips)


def trip_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Trips of the breadcrumbs and of the trip table, with placeholders flagged."""
    inputs = Inputs(spark, root, share_records=True)
    return reports.trip_reconciliation(inputs.breadcrumbs, inputs.trips)


def vehicle_daily_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance per vehicle and service day from the trips' distance counters."""
    return reports.vehicle_daily_distance(Inputs(spark, root).valid)


def vehicle_latest_position(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's latest valid breadcrumb."""
    return reports.vehicle_latest_position(Inputs(spark, root).valid)


def silent_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Roster vehicles without a valid breadcrumb on a service day."""
    inputs = Inputs(spark, root, share_records=True)
    return reports.silent_vehicles(inputs.roster, inputs.valid)


def seconds_to_clock(spark: SparkSession, root: str) -> DataFrame:
    """Clock parts of every distinct ``ACT_TIME`` of the valid records."""
    return reports.seconds_to_clock_table(Inputs(spark, root).valid)


def speed_color(spark: SparkSession, root: str) -> DataFrame:
    """Map colour of every distinct finite breadcrumb speed."""
    speeds = reports.finite_speeds(Inputs(spark, root).breadcrumbs).select("speed").distinct()
    color = geo.speed_color(F.col("speed"))
    return speeds.select("speed", color.alias("c")).select("speed", "c.red", "c.green", "c.blue")


def drop_redundant_breadcrumbs(spark: SparkSession, root: str) -> DataFrame:
    """One valid record per vehicle, service day and second."""
    return redundancy.drop_redundant(Inputs(spark, root).valid)


# Trips and stop events ----------------------------------------------------------


def trip_conflict_report(spark: SparkSession, root: str) -> DataFrame:
    """Stop-event trips dropped as ambiguous, per day directory."""
    return stops.trip_conflicts(Inputs(spark, root).stop_rows)


def stop_arrival_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Arrival timestamp of every stop row."""
    return stop_reports.stop_arrival_timestamps(Inputs(spark, root).stop_rows)


def breadcrumb_incremental_load(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Counts of the loads that add breadcrumbs to the tables, one arrival day after another.

    ``tables`` is the folder of the job's tables. A later call with the same one loads only days that
    are not loaded yet; by default each call starts new tables.
    """
    inputs = Inputs(spark, root)
    folder = tables or f"{shared_dir(spark)}/incremental-{uuid.uuid4().hex}"
    raw = crumbs.arrived_records(inputs.table("crumb_files"), inputs.table("crumb_messages"))
    valid = validation.valid_records(validation.validate(raw, inputs.roster)).withColumn(
        "service_date", service_date(F.col("OPD_DATE")))
    run = f"{folder}/_input/{uuid.uuid4().hex}"
    valid.write.partitionBy("arrived").parquet(f"{run}/records")
    records = spark.read.schema(valid.schema).parquet(f"{run}/records")
    loaded = increments.load_by_arrival(spark, folder, records, store(inputs.trips_after_stops, f"{run}/trips"))
    return loaded.loads().select(
        F.to_date(F.col("load_id").cast("string"), "yyyyMMdd").alias("load_date"),
        "records", "rows_added", "rows_removed", "rows_total", "trips_inserted")


def stop_location_positions(spark: SparkSession, root: str, limit_s: int = 30) -> DataFrame:
    """Where each stop location lies, by the breadcrumbs nearest to bus arrivals."""
    inputs = Inputs(spark, root)
    return stop_matching.stop_location_positions(inputs.stop_rows, inputs.valid, limit_s)


def stop_segment_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Mean bus speed between consecutive stops per route and direction."""
    # Stored records keep the filters below from being pushed into the sources, which would decode them twice.
    inputs = Inputs(spark, root, share_records=True)
    return stop_matching.stop_segment_speeds(travel_time.stop_segments(inputs.stop_rows), inputs.breadcrumbs)


def schedule_adherence(spark: SparkSession, root: str, early_s: int = 60, late_s: int = 180) -> DataFrame:
    """How punctual buses are per route, direction and scheduled hour."""
    return stop_matching.schedule_adherence(Inputs(spark, root).stop_rows, early_s, late_s)


def stop_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Trip rows of each trip on stop pages, in stop messages and in both."""
    inputs = Inputs(spark, root)
    return stop_matching.stop_feed_reconciliation(inputs.stop_rows, inputs.table("stop_messages"))


def headway_by_stop(spark: SparkSession, root: str) -> DataFrame:
    """Headways between bus arrivals per stop, route, direction and day."""
    return stop_reports.headway_by_stop(Inputs(spark, root).stop_rows)


def stop_dwell_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Mean dwell and passenger totals per stop location."""
    return stop_reports.stop_dwell_by_location(Inputs(spark, root).stop_rows)


def route_daily_boardings(spark: SparkSession, root: str) -> DataFrame:
    """Trips, boardings and alightings per route and day."""
    return stop_reports.route_daily_boardings(Inputs(spark, root).stop_rows)


# Message streams ----------------------------------------------------------------


def late_breadcrumb_report(spark: SparkSession, root: str) -> DataFrame:
    """How late valid breadcrumb messages arrive, per service day."""
    inputs = Inputs(spark, root)
    checked = validation.validate(crumbs.message_records(inputs.table("crumb_messages")),
                                  inputs.roster)
    return lateness.late_breadcrumb_report(validation.valid_records(checked))


# Publishing and compaction ------------------------------------------------------


# Whole loads, SQL and feeds ----------------------------------------------------


# Speeds inside the default map box, written as parameterised SQL.
AREA_SPEEDS_SQL = """
SELECT longitude, latitude, speed
FROM breadcrumb
WHERE longitude BETWEEN :lon_min AND :lon_max
  AND latitude BETWEEN :lat_min AND :lat_max
"""


def sql_query(spark: SparkSession, root: str, text: str = AREA_SPEEDS_SQL,
              args: dict | None = None) -> DataFrame:
    """Run SQL text with named parameters over the ``breadcrumb`` and ``trip`` tables.

    The tables are registered as temporary views of the batch-load results. Without
    arguments the default text returns the speeds inside the default map box.
    """
    inputs = Inputs(spark, root, share_records=True)
    inputs.breadcrumbs.select(*BREADCRUMB_COLUMNS).createOrReplaceTempView("breadcrumb")
    inputs.trips.select(*TRIP_COLUMNS).createOrReplaceTempView("trip")
    if args is None and text == AREA_SPEEDS_SQL:
        lon_min, lon_max, lat_min, lat_max = DEFAULT_BOX
        args = {"lon_min": lon_min, "lon_max": lon_max, "lat_min": lat_min, "lat_max": lat_max}
    return spark.sql(text, args=args or {})


def feed_fetch(spark: SparkSession, root: str, base_url: str | None = None) -> DataFrame:
    """Fetch each roster vehicle's feed; failing vehicles are reported, not fatal.

    ``base_url`` is the feed address the vehicle id is appended to. The default points
    at a ``feeds/`` folder beside the input tables, read through ``file://`` URLs.
    """
    url = base_url or f"file://{root.rstrip('/')}/feeds/"
    return feeds.fetch_feeds(Inputs(spark, root).roster, url)


def stop_location_clusters(spark: SparkSession, root: str, link_m: float = 25.0,
                           min_points: int = 5) -> DataFrame:
    """Places where buses stand still: clusters of zero-speed points within ``link_m``."""
    return clusters.stop_location_clusters(Inputs(spark, root, share_records=True).breadcrumbs, link_m, min_points)


def stop_location_clusters_bound(spark: SparkSession, root: str, link_m: float = 25.0) -> DataFrame:
    """Every standstill position with its exact cluster and the crowd in its 25-metre cell.

    The most positions found in one cell are logged.
    """
    found = settle(clusters.standstill_positions(Inputs(spark, root, share_records=True).breadcrumbs, link_m))
    most = found.agg(F.max("cell_positions")).first()[0] or 0
    LOG.info("most standstill positions in one cell: %d", most)
    return found


def segment_travel_time_model(spark: SparkSession, root: str,
                              test_fraction: float = 0.2) -> DataFrame:
    """Held-out predictions of a stop-to-stop travel time model.

    Trained on stop-event segments with route, direction, hour, day type and the
    route's breadcrumb speed at that hour; ``predicted_s`` sits beside ``travel_s``.
    """
    inputs = Inputs(spark, root, share_records=True)
    # Training reads the segments many times, and the route speeds are read twice.
    route_speed = settle(reports.route_hourly_speed(inputs.breadcrumbs, inputs.trips))
    segments = settle(travel_time.with_route_speed(travel_time.stop_segments(inputs.stop_rows),
                                                   route_speed))
    return travel_time.train_and_score(segments, test_fraction)


# Intermediate steps of the loads, as queries of their own ---------------------

def stop_trip_headings(spark: SparkSession, root: str) -> DataFrame:
    """Trip id text of every ``<h2>`` heading of every stop page, in page order."""
    pages_df = Inputs(spark, root).table("stop_pages")
    return pages.trip_headings(pages_df)


def stop_page_date(spark: SparkSession, root: str) -> DataFrame:
    """The date that ends each stop page's first ``<h1>``, or null."""
    pages_df = Inputs(spark, root).table("stop_pages")
    return pages_df.select("page_id", "day_dir", pages.page_date(F.col("html")).alias("page_date"))


def point_speed(spark: SparkSession, root: str) -> DataFrame:
    """Every valid record with its point speed, before speedless rows are dropped."""
    return speed.point_speeds(Inputs(spark, root).valid).select(
        "EVENT_NO_TRIP", "ACT_TIME", "METERS", "GPS_LATITUDE", "GPS_LONGITUDE", "OPD_DATE",
        "VEHICLE_ID", "speed")


def breadcrumb_stream_decode(spark: SparkSession, root: str) -> DataFrame:
    """Breadcrumb messages decoded as the stream decodes them, one row per message id."""
    return crumbs.decode_crumb_messages(Inputs(spark, root).table("crumb_messages"))


def normalize_trips(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned and decoded stop-event trip rows of each day directory."""
    return stops.day_trip_rows(Inputs(spark, root).stop_rows)


def trip_insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """The stop-event trips the load inserts: candidates whose id is not stored yet."""
    inputs = Inputs(spark, root)
    return inputs.stop_trip_candidates.join(
        inputs.stored_trips.select("trip_id"), "trip_id", "left_anti").select(*TRIP_COLUMNS)
