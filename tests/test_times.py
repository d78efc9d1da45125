"""Reports on zone-less timestamps are the same in every session time zone, and bad seconds give null."""

import datetime as dt

import pytest

from crumbline.operators import reports, stop_reports


@pytest.fixture()
def summer_time(spark):
    """A session zone whose clocks skip an hour on the tested day."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield dt.datetime(2026, 3, 8)
    spark.conf.set("spark.sql.session.timeZone", before)


def test_gaps_and_dwells_across_skipped_hour(spark, summer_time):
    stamps = [summer_time + dt.timedelta(hours=h, seconds=s) for h, s in [(1, 3_500), (2, 10), (2, 1_805), (3, 10)]]
    rows = spark.createDataFrame([(t, 45.5, -122.5, 0.0, 5) for t in stamps],
                                 "tstamp timestamp_ntz, latitude double, longitude double, speed double, trip_id long")
    assert sorted(r.gap_seconds for r in reports.trip_gps_gaps(rows).collect()) == [1_795, 1_805]
    summary = reports.trip_summary(rows).first()
    assert (summary.first_ts, summary.duration_s) == (stamps[0], 3_710)
    assert reports.trip_dwell_episodes(rows).count() == 1


def test_arrival_beyond_the_calendar_is_null(spark):
    day, times = dt.date(2026, 3, 1), ["90000", "-1", "999999999999999999", "-99999999999999", "x", None, "250000000000"]
    rows = spark.createDataFrame([(1, 1, k, "5", day, {"arrive_time": t}) for k, t in enumerate(times)],
                                 "page_id long, table_no int, row_no int, trip_id string, page_date date, cells map<string,string>")
    found = {r.row_no: r.arrive_ts for r in stop_reports.stop_arrival_timestamps(rows).collect()}
    assert found.pop(0) == dt.datetime(2026, 3, 2, 1) and found.pop(1) == dt.datetime(2026, 2, 28, 23, 59, 59)
    assert found.pop(6).year == 9948 and set(found.values()) == {None}
