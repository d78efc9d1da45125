"""Point speeds on small hand-made trips."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from crumbline.operators import speed
from crumbline.schemas import RAW_CRUMB_SCHEMA

INF = math.inf
CASES = [
    ("plain", [(100, 0), (105, 50), (110, 80)], [10, 10, 6]),
    ("lone point", [(100, 7)], [None]),
    ("first point repeated", [(100, 0), (100, 0), (105, 40)], [None, None, 8]),
    ("middle point repeated", [(100, 0), (105, 50), (105, 50), (110, 80)], [10, 10, None, 6]),
    ("same time further on", [(100, 0), (105, 50), (105, 60)], [10, 10, INF]),
    ("distance goes back", [(100, 90), (105, 40)], [-10, -10]),
]


def _records(points, opd="05JAN2024:00:00:00", trip=7):
    return [(trip, 8, opd, 3001, m, t, -122.65, 45.51 + i * 1e-5, 9.0, 0.8)
            for i, (t, m) in enumerate(points)]


@pytest.mark.parametrize("name,points,expected", CASES)
def test_speed_cases(spark, name, points, expected):
    df = spark.createDataFrame(_records(points), RAW_CRUMB_SCHEMA)
    rows = speed.point_speeds(df).orderBy("ACT_TIME", "METERS", "GPS_LATITUDE").collect()
    assert [r["speed"] for r in rows] == expected, name


def test_past_midnight_rolls_over(spark):
    df = spark.createDataFrame(_records([(86399, 0), (86404, 20)], opd="31DEC2022:00:00:00"),
                               RAW_CRUMB_SCHEMA)
    rows = speed.breadcrumb_rows(df).orderBy("tstamp").collect()
    assert [r["speed"] for r in rows] == [4, 4]
    assert rows[1]["tstamp"] == dt.datetime(2023, 1, 1, 0, 0, 4)


def test_hot_trip_spanning_days_matches_whole_trip_order(spark):
    # One trip id on several days; order is by ACT_TIME whatever the day.
    points = [(t, m) for t, m in [(50, 5), (10, 1), (30, 3), (30, 3), (70, 9), (90, 9)]]
    recs = [r[:2] + (f"0{d}JAN2024:00:00:00",) + r[3:]
            for d, r in zip([1, 2, 3, 4, 5, 6], _records(points, trip=-1))]
    df = spark.createDataFrame(recs, RAW_CRUMB_SCHEMA)
    got = sorted(((r["ACT_TIME"], r["speed"]) for r in speed.point_speeds(df).collect()),
                 key=lambda x: (x[0], x[1] is None, x[1] or 0))
    assert got == [(10, 0.1), (30, 0.1), (30, None), (50, 0.1), (70, 0.2), (90, 0.0)]


def test_placeholder_vehicle_is_earliest_record(spark):
    recs = _records([(200, 5), (100, 9)], trip=11)
    recs[1] = recs[1][:3] + (3002,) + recs[1][4:]
    df = spark.createDataFrame(recs, RAW_CRUMB_SCHEMA)
    stored = spark.createDataFrame([], "trip_id bigint, route_id bigint, vehicle_id bigint, "
                                       "service_key string, direction string")
    row = speed.placeholder_trips(df, stored).collect()[0]
    assert (row["trip_id"], row["route_id"], row["vehicle_id"], row["service_key"],
            row["direction"]) == (11, -1, 3002, "Weekday", "Out")


def test_redundant_records_dropped_before_speeds(spark):
    from crumbline.operators import redundancy

    # Two reports of the same vehicle second (made up), the later one further on.
    df = spark.createDataFrame(_records([(100, 0), (105, 50), (105, 60), (110, 80)]),
                               RAW_CRUMB_SCHEMA)
    kept = redundancy.as_records(redundancy.drop_redundant(df))
    speeds = [r["speed"] for r in speed.point_speeds(kept).orderBy("ACT_TIME").collect()]
    assert speeds == [10, 10, 6]
