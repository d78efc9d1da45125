"""Reports that match stop events with other data, against plain Python over the same rows."""

import datetime as dt
import json
import math
from collections import defaultdict

import bruteforce
import pytest
from common import data_dir
from pyspark.sql import Row

from crumbline.operators import stop_matching, travel_time
from crumbline.plans import queries
from crumbline.plans.inputs import Inputs


def whole(text):
    """A cell as an integer, or None."""
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module")
def odd(spark):
    """Stop rows and valid records of the odd tables, collected."""
    inputs = Inputs(spark, data_dir("odd"))
    roster, records = bruteforce.load_inputs(data_dir("odd"))
    return inputs.stop_rows.collect(), [r for r in records if bruteforce.reject_reason(r, roster) is None]


def visits(rows, *names):
    found = {(r.page_date, whole(r.trip_id), *(whole(r.cells.get(n)) for n in names)) for r in rows if r.page_date}
    return {v for v in found if None not in v and v[1] > 0}


def plain_positions(rows, valid):
    by_trip, expected = defaultdict(list), defaultdict(list)
    for r in valid:
        by_trip[bruteforce.service_day(r["OPD_DATE"]), r["EVENT_NO_TRIP"]].append(r)
    for day, trip, place, time in visits(rows, "location_id", "arrive_time"):
        near = [(abs(r["ACT_TIME"] - time), r["ACT_TIME"], r["METERS"], r["GPS_LATITUDE"], r["GPS_LONGITUDE"])
                for r in by_trip[day, trip] if abs(r["ACT_TIME"] - time) <= 30]
        expected[place].append(min(near) if near else None)
    for place, found in expected.items():
        hits = [f for f in found if f]
        yield place, len(found), len(hits), *(sum(h[k] for h in hits) / len(hits) if hits else None for k in (3, 4))


def close(found, expected):
    found, expected = sorted(map(tuple, found)), sorted(map(tuple, expected))
    assert len(found) == len(expected)
    for a, b in zip(found, expected):
        assert all(x == y or math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a, b)), (a, b)


def test_positions_look_back_only(spark):
    """A frame up to a trip's end takes time with the square of its points."""
    plan = queries.stop_location_positions(spark, data_dir("odd"))._jdf.queryExecution().toString().lower()
    assert "currentrow" in plan.replace("$", "") and "unboundedfollowing" not in plan


def test_stop_location_positions(spark, odd):
    found = queries.stop_location_positions(spark, data_dir("odd")).collect()
    close(found, plain_positions(*odd))


def page_rows(spark, rows):
    """Stop rows of a made-up page."""
    return spark.createDataFrame(
        [Row(page_date=day, trip_id=trip, cells={k: None if v is None else str(v) for k, v in cells.items()})
         for day, trip, cells in rows], "page_date date, trip_id string, cells map<string,string>")


def test_nearest_breadcrumb_takes_the_earlier_of_equals_and_keeps_the_limit(spark):
    day = dt.date(2026, 3, 1)
    times = [100, 100, 120, 1_000, 5_000]
    valid = spark.createDataFrame(
        [("01MAR2026:00:00:00", 5, t, 10 - k, 45.0 + k, -122.0) for k, t in enumerate(times)],
        "OPD_DATE string, EVENT_NO_TRIP long, ACT_TIME long, METERS long, GPS_LATITUDE double, GPS_LONGITUDE double")
    rows = page_rows(spark, [(day, "5", {"location_id": place, "arrive_time": time}) for place, time in [
        (1, 110), (2, 1_030), (3, 1_031), (4, -10 ** 18), (5, 121), (5, 121)]] + [(None, "5", {}), (day, "x", {})])
    found = {r.location_id: (r.visits, r.matched, r.latitude) for r in stop_matching.stop_location_positions(rows, valid).collect()}
    assert found == {1: (1, 1, 46.0), 2: (1, 1, 48.0), 3: (1, 0, None), 4: (1, 0, None), 5: (1, 1, 47.0)}


def plain_segment_speeds(segments, points):
    expected, by_trip = defaultdict(lambda: [0, []]), defaultdict(list)
    for p in points:
        by_trip[p[4]].append(p)
    for s in segments:
        start, end = (dt.datetime.combine(s.page_date, dt.time()) + dt.timedelta(seconds=t)
                      for t in (s.arrive_time, s.next_arrive_time))
        speeds = [p[3] for p in by_trip[s.trip_no] if start <= p[0] < end and math.isfinite(p[3])]
        if speeds:
            group = expected[s.route_number, s.direction, s.location_id, s.next_location_id]
            group[0] += 1
            group[1] += speeds
    return [(*key, passes, len(speeds), sum(speeds) / len(speeds)) for key, (passes, speeds) in expected.items()]


def test_stop_segment_speeds(spark, odd):
    segments = travel_time.stop_segments(Inputs(spark, data_dir("odd")).stop_rows).collect()
    found = queries.stop_segment_speeds(spark, data_dir("odd")).collect()
    close(found, plain_segment_speeds(segments, bruteforce.breadcrumb_rows(odd[1])))


def test_breadcrumb_on_two_segments_counts_on_both(spark):
    """A trip id on two days overlaps itself after midnight; one segment lasts for days."""
    day = dt.date(2026, 3, 1)
    stops = [(day, 1, 90_000), (day, 2, 91_000), (day, 3, 400_000), (day + dt.timedelta(1), 1, 3_000),
             (day + dt.timedelta(1), 2, 5_000)]
    segments = travel_time.stop_segments(page_rows(spark, [(d, "5", {
        "route_number": 9, "direction": 0, "location_id": place, "arrive_time": t, "leave_time": t, "service_key": "W"})
        for d, place, t in stops]))
    midnight = dt.datetime(2026, 3, 2)
    points = [(midnight + dt.timedelta(seconds=s), 45.0, -122.0, speed, 5) for s, speed in [
        (3_599, 1.0), (3_600, 2.0), (4_600, 3.0), (4_600, 3.0), (5_000, 8.0), (300_000, 4.0), (4_000, math.inf)]]
    found = stop_matching.stop_segment_speeds(segments, spark.createDataFrame(
        points, "tstamp timestamp_ntz, latitude double, longitude double, speed double, trip_id long")).collect()
    expected = plain_segment_speeds(segments.collect(), points)
    close(found, expected)
    assert sum(row[5] for row in expected) == 9


def test_schedule_adherence(spark, odd):
    expected = defaultdict(list)
    for _, route, direction, _, _, planned, actual in {
            (d, r, di, t, lo, s, a) for d, t, r, di, lo, s, a in visits(
                odd[0], "route_number", "direction", "location_id", "stop_time", "arrive_time")}:
        expected[route, direction, planned // 3600 % 24].append(actual - planned)
    found = queries.schedule_adherence(spark, data_dir("odd")).collect()
    close(found, [(*key, len(d), sum(x < -60 for x in d), sum(x > 180 for x in d), sum(d) / len(d))
                  for key, d in expected.items()])


def test_stop_feed_reconciliation(spark, odd):
    rows = {(whole(r.trip_id), whole(r.cells.get("route_number")), whole(r.cells.get("vehicle_number")),
             r.cells.get("service_key"), r.cells.get("direction")) for r in odd[0]}
    stream = set()
    for _, payload in set(bruteforce.read_rows(data_dir("odd"), "stop_messages", ["msg_id", "payload"])):
        try:
            found = json.loads(json.loads(payload))
        except (TypeError, ValueError):
            continue
        for r in found if isinstance(found, list) else [found]:
            ids = [bruteforce.to_int(r.get(n)) for n in ("trip_id", "route_number", "vehicle_number")]
            direction = r.get("direction")
            direction = direction if isinstance(direction, (str, type(None))) else str(bruteforce.to_int(direction))
            stream.add((*ids, r.get("service_key"), direction))
    rows, stream = ({r for r in side if None not in r and r[0] > 0} for side in (rows, stream))
    expected = [(t, *(sum(r[0] == t for r in side) for side in (rows, stream, rows & stream)))
                for t in {r[0] for r in rows | stream}]
    found = queries.stop_feed_reconciliation(spark, data_dir("odd")).collect()
    close(found, expected)
    assert any(row[1] != row[2] for row in expected)


def test_whole_number_directions_equal_page_text(spark):
    day = dt.date(2026, 3, 1)
    cells = {"route_number": 1, "vehicle_number": 2, "service_key": "W"}
    pages = page_rows(spark, [(day, str(k), cells | {"direction": d}) for k, d in [(1, "0"), (2, "1"), (3, "0.0"), (4, "0")]])
    sent = [{"trip_id": str(k), "route_number": 1.0, "vehicle_number": 2, "service_key": "W", "direction": d}
            for k, d in [(1, 0.0), (2, 1), (3, "0.0"), (4, "0.0")]]
    stream = spark.createDataFrame([(1, None, json.dumps(json.dumps(sent)))],
                                   "msg_id long, publish_time timestamp_ntz, payload string")
    found = {r.trip_id: r.shared_rows for r in stop_matching.stop_feed_reconciliation(pages, stream).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 0}
