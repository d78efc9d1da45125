"""Further reports against plain-Python computations on sf0.01."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from common import data_dir

from crumbline.functions.geo import EARTH_RADIUS_M
from crumbline.operators import reports, stop_reports
from crumbline.plans.inputs import Inputs


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, data_dir("sf0.01"))


def _int(text):
    try:
        return int(text) if text is not None and text.strip().lstrip("+-").isdigit() else None
    except ValueError:
        return None


def test_trip_distance_check(inputs):
    recs = inputs.valid.select("EVENT_NO_TRIP", "ACT_TIME", "METERS", "GPS_LATITUDE",
                               "GPS_LONGITUDE").collect()
    trips = defaultdict(list)
    for r in recs:
        if r[0] != -1:
            trips[r[0]].append(tuple(r[1:]))

    def hav(a, b):
        p1, p2 = math.radians(a[2]), math.radians(b[2])
        dl = math.radians(b[3] - a[3])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))

    got = {r["trip_id"]: r for r in reports.trip_distance_check(inputs.valid).collect()}
    assert set(got) == set(trips)
    for trip, pts in trips.items():
        pts.sort()
        path = sum(hav(a, b) for a, b in zip(pts, pts[1:]))
        odo = max(p[1] for p in pts) - min(p[1] for p in pts)
        g = got[trip]
        assert g["points"] == len(pts) and g["odometer_m"] == odo
        assert math.isclose(g["path_m"], path, rel_tol=1e-9, abs_tol=1e-6)


def _stop_rows(inputs):
    return inputs.stop_rows.collect()


def test_headways(inputs):
    visits = set()
    for r in _stop_rows(inputs):
        c = r["cells"]
        trip = _int(r["trip_id"])
        vals = [_int(c.get(k)) for k in ("route_number", "direction", "location_id", "arrive_time")]
        if r["page_date"] is None or trip is None or trip <= 0 or None in vals:
            continue
        visits.add((r["page_date"], vals[0], vals[1], vals[2], trip, vals[3]))
    groups = defaultdict(list)
    for d, route, direction, loc, trip, t in visits:
        groups[(d, route, direction, loc)].append(t)
    got = {tuple(r[:4]): r for r in stop_reports.headway_by_stop(inputs.stop_rows).collect()}
    assert set(got) == set(groups)
    for key, times in groups.items():
        times.sort()
        gaps = [b - a for a, b in zip(times, times[1:])]
        g = got[key]
        assert g["arrivals"] == len(times)
        assert g["max_headway_s"] == (max(gaps) if gaps else None)
        if gaps:
            assert math.isclose(g["mean_headway_s"], sum(gaps) / len(gaps))


def test_dwell_and_boardings(inputs):
    dwell_visits, board_visits = set(), set()
    for r in _stop_rows(inputs):
        c = r["cells"]
        trip = _int(r["trip_id"])
        if trip is None or trip <= 0:
            continue
        loc, arr = _int(c.get("location_id")), _int(c.get("arrive_time"))
        ons, offs, dwell = _int(c.get("ons")), _int(c.get("offs")), _int(c.get("dwell"))
        if loc is not None and arr is not None:
            dwell_visits.add((trip, loc, arr, dwell, ons, offs))
        route = _int(c.get("route_number"))
        if r["page_date"] is not None and None not in (route, loc, arr):
            board_visits.add((r["page_date"], route, trip, loc, arr, ons, offs))
    by_loc = defaultdict(list)
    for v in dwell_visits:
        by_loc[v[1]].append(v)
    got = {r["location_id"]: r for r in stop_reports.stop_dwell_by_location(inputs.stop_rows).collect()}
    assert set(got) == set(by_loc)
    for loc, vs in by_loc.items():
        dw = [v[3] for v in vs if v[3] is not None]
        assert got[loc]["visits"] == len(vs)
        assert got[loc]["ons"] == sum(v[4] for v in vs if v[4] is not None)
        if dw:
            assert math.isclose(got[loc]["mean_dwell_s"], sum(dw) / len(dw))
    by_route = defaultdict(list)
    for v in board_visits:
        by_route[(v[0], v[1])].append(v)
    got = {(r["service_date"], r["route_number"]): r
           for r in stop_reports.route_daily_boardings(inputs.stop_rows).collect()}
    assert set(got) == set(by_route)
    for key, vs in by_route.items():
        assert got[key]["trips"] == len({v[2] for v in vs})
        assert got[key]["offs"] == sum(v[6] for v in vs if v[6] is not None)
