"""Reports against plain-Python computations over the collected breadcrumb rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from common import data_dir

from crumbline.operators import reports
from crumbline.plans import queries
from crumbline.plans.inputs import Inputs


@pytest.fixture(scope="module")
def crumbs(spark):
    inputs = Inputs(spark, data_dir("sf0.01"))
    rows = inputs.breadcrumbs.collect()
    return inputs, rows


def _by_trip(rows):
    out = defaultdict(list)
    for r in rows:
        out[r["trip_id"]].append(r)
    return out


def test_gps_gaps(crumbs):
    inputs, rows = crumbs
    expected = set()
    for trip, pts in _by_trip(rows).items():
        stamps = sorted({p["tstamp"] for p in pts})
        for a, b in zip(stamps, stamps[1:]):
            if (b - a).total_seconds() > 120:
                expected.add((trip, a, b, int((b - a).total_seconds())))
    got = {tuple(r) for r in reports.trip_gps_gaps(inputs.breadcrumbs).collect()}
    assert got == expected


def test_dwell_episodes(crumbs):
    inputs, rows = crumbs
    expected = set()
    for trip, pts in _by_trip(rows).items():
        pts.sort(key=lambda p: (p["tstamp"], p["speed"], p["latitude"], p["longitude"]))
        run = []
        for p in pts + [None]:
            if p is not None and p["speed"] == 0:
                run.append(p)
                continue
            if run and (run[-1]["tstamp"] - run[0]["tstamp"]).total_seconds() >= 30:
                expected.add((trip, run[0]["tstamp"], run[-1]["tstamp"], len(run),
                              run[0]["latitude"], run[0]["longitude"]))
            run = []
    got = {tuple(r) for r in reports.trip_dwell_episodes(inputs.breadcrumbs).collect()}
    assert got == expected


def test_trip_summary(crumbs):
    inputs, rows = crumbs
    got = {r["trip_id"]: r for r in reports.trip_summary(inputs.breadcrumbs).collect()}
    for trip, pts in _by_trip(rows).items():
        finite = [p["speed"] for p in pts if math.isfinite(p["speed"])]
        g = got[trip]
        assert g["points"] == len(pts)
        assert g["duration_s"] == int((max(p["tstamp"] for p in pts)
                                       - min(p["tstamp"] for p in pts)).total_seconds())
        assert g["infinite_points"] == sum(1 for p in pts if math.isinf(p["speed"]))
        assert g["max_speed"] == (max(finite) if finite else None)


def _rank_ok(value, values, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_grid_quantiles_within_rank_error(crumbs):
    inputs, rows = crumbs
    cells = defaultdict(list)
    for r in rows:
        if math.isfinite(r["speed"]):
            cells[(math.floor(r["longitude"] * 200), math.floor(r["latitude"] * 200))].append(
                r["speed"])
    got = reports.grid_speed_quantiles(inputs.breadcrumbs).collect()
    assert len(got) == len(cells)
    for r in got:
        values = cells[(r["cell_x"], r["cell_y"])]
        assert r["points"] == len(values)
        assert _rank_ok(r["p50"], values, 0.5) and _rank_ok(r["p90"], values, 0.9)


def test_distinct_vehicles_within_error(crumbs):
    inputs, _ = crumbs
    valid = inputs.valid.select("GPS_LONGITUDE", "GPS_LATITUDE", "VEHICLE_ID").collect()
    cells = defaultdict(set)
    for r in valid:
        cells[(math.floor(r[0] * 200), math.floor(r[1] * 200))].add(r[2])
    for r in reports.distinct_vehicles_per_cell(inputs.valid).collect():
        exact = len(cells[(r["cell_x"], r["cell_y"])])
        assert abs(r["vehicles"] - exact) <= max(1, 0.05 * exact)


def test_fastest_trips_per_route(spark, crumbs):
    inputs, _ = crumbs
    summary = {r["trip_id"]: r["mean_speed"]
               for r in reports.trip_summary(inputs.breadcrumbs).collect()}
    routes = defaultdict(list)
    for t in inputs.trips.collect():
        if summary.get(t["trip_id"]) is not None:
            routes[t["route_id"]].append((-summary[t["trip_id"]], t["trip_id"]))
    expected = set()
    for route, items in routes.items():
        for rank, (neg, trip) in enumerate(sorted(items)[:3], start=1):
            expected.add((route, rank, trip))
    got = {(r["route_id"], r["rank"], r["trip_id"])
           for r in queries.fastest_trips_per_route(spark, data_dir("sf0.01")).collect()}
    assert got == expected
