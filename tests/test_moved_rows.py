"""How often loads and reports sort, move and decode their rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crumbline.functions.times import service_date
from crumbline.operators import speed, stop_matching
from crumbline.schemas import RAW_CRUMB_SCHEMA
from crumbline.sources import crumbs
from crumbline.streaming.archive import distinct_messages

MESSAGES = "msg_id bigint, publish_time timestamp_ntz, payload string"


@pytest.fixture
def records(spark, scratch_dir):
    """An empty table of valid records."""
    spark.createDataFrame([], RAW_CRUMB_SCHEMA).write.parquet(f"{scratch_dir}/records")
    return spark.read.schema(RAW_CRUMB_SCHEMA).parquet(f"{scratch_dir}/records")


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_points_are_sorted_once_for_each_level(records):
    plan = executed(speed.breadcrumb_rows(records))
    assert plan.count("Sort [") == plan.count("Exchange hashpartitioning") == 2


def test_segment_join_computes_each_time_once(spark, records):
    segments = spark.range(3).select(
        F.lit(dt.date(2022, 12, 7)).alias("page_date"), *(F.col("id").alias(name) for name in (
            "trip_no", "route_number", "direction", "day_type", "location_id", "arrive_time", "leave_time",
            "next_location_id", "next_arrive_time")))
    plan = optimized(stop_matching.stop_segment_speeds(segments, speed.breadcrumb_rows(records)))
    assert not [line for line in plan.splitlines() if "Filter" in line and "hour(" in line]


def test_messages_without_copies_are_decoded_in_place(spark):
    messages = spark.range(3).select(F.col("id").alias("msg_id"), F.lit(dt.datetime(2022, 12, 7)).cast(
        "timestamp_ntz").alias("publish_time"), F.lit("{}").alias("payload"))
    assert "Exchange" not in executed(crumbs.decode_distinct_messages(messages))


@pytest.mark.parametrize("limit", [0, 10])
def test_copies_of_messages_are_dropped(spark, limit):
    """Made-up messages: copies, one id with two payloads, and repeated rows without an id."""
    at = dt.datetime(2022, 12, 7)
    rows = [(1, at, "a"), (2, at, "b"), (2, at, "b"), (3, at, "c"), (3, at, "d"), (None, at, "e"), (None, at, "e")]
    found = distinct_messages(spark.createDataFrame(rows, MESSAGES).repartition(3), limit).collect()
    assert sorted(map(str, found)) == sorted(map(str, spark.createDataFrame(rows, MESSAGES).distinct().collect()))


def test_service_days_equal_those_read_by_pattern(spark):
    stamps = ["07DEC2022:00:00:00", "7DEC2022:00:00:00", "29feb2024:00:00:00", "29FEB2023:00:00:00", "1 JAN2023", "1TJAN2023",
              "00JAN2023", "31Sep2023", "01JANU2023", "01ANF2023", "01MAY0000", "01MAY+202", "01MAY+12022", "", ":", "01OCT99", None]
    days = spark.createDataFrame([(stamp,) for stamp in stamps], "stamp string").repartition(1).select(
        "stamp", service_date(F.col("stamp")).cast("string").alias("day"),
        F.try_to_date(F.substring_index("stamp", ":", 1), "ddMMMyyyy").cast("string").alias("expected")).collect()
    assert [(r.stamp, r.day) for r in days] == [(r.stamp, r.expected) for r in days]
