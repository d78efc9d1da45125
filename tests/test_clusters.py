"""Stop-location clusters against a union-find over all point pairs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from common import data_dir

from crumbline.functions.geo import EARTH_RADIUS_M
from crumbline.operators import clusters
from crumbline.plans.inputs import Inputs
from crumbline.session import settle


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def brute_force(points, link_m=25.0, min_points=5):
    parent = list(range(len(points)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(points)):
        for j in range(i + 1, len(points)):
            if haversine(points[i][1:], points[j][1:]) <= link_m:
                parent[find(i)] = find(j)
    groups = {}
    for i, p in enumerate(points):
        groups.setdefault(find(i), []).append(p)
    out = set()
    for members in groups.values():
        if len(members) >= min_points:
            out.add((len(members), len({m[0] for m in members}),
                     round(sum(m[1] for m in members) / len(members), 9),
                     round(sum(m[2] for m in members) / len(members), 9)))
    return out


def test_chain_links_across_cells(spark):
    # A made-up chain of points 20 m apart along a street, plus a far point.
    step = 20.0 / (EARTH_RADIUS_M * math.pi / 180)
    rows = [(1, 45.5 + i * step, -122.6, 0.0) for i in range(12)] + [(2, 45.6, -122.6, 0.0)]
    df = spark.createDataFrame(
        [(t, None, lat, lon, s) for t, lat, lon, s in rows],
        "trip_id bigint, tstamp timestamp_ntz, latitude double, longitude double, speed double")
    got = clusters.stop_location_clusters(df, min_points=1).collect()
    assert sorted(r["points"] for r in got) == [1, 12]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_clusters_match_pairwise_union_find(spark, folder):
    rows = Inputs(spark, data_dir(folder)).breadcrumbs
    pts = [(r["trip_id"], r["latitude"], r["longitude"]) for r in
           rows.where("speed = 0 and trip_id != -1").collect()]
    got = {(r["points"], r["trips"], round(r["center_lat"], 9), round(r["center_lon"], 9))
           for r in clusters.stop_location_clusters(rows).collect()}
    assert got == brute_force(pts)


def points_frame(spark, places):
    return spark.createDataFrame([(1, lat, lon, 0.0) for lat, lon in places],
                                 "trip_id bigint, latitude double, longitude double, speed double")


@pytest.mark.parametrize("direct", [0, clusters.DIRECT_PAIRS])
def test_position_clusters_match_all_pairs(spark, monkeypatch, direct):
    """Made-up crowds, some just within and some just beyond the link distance, in every way to compare."""
    monkeypatch.setattr(clusters, "DIRECT_PAIRS", direct)
    monkeypatch.setattr(clusters, "DIRECT_SHARE", 0 if direct == 0 else clusters.DIRECT_SHARE)
    chance, metre = random.Random(4), 180 / math.pi / EARTH_RADIUS_M
    places = [(45.5 + metre * (y + chance.gauss(0, 4)), -122.6 + metre * (x + chance.gauss(0, 4)) / 0.7)
              for y, x in [(0, 0), (0, 32), (30, 0), (70, 70), (110, 75), (-60, 10)] for _ in range(60)]
    places += [places[0]] * 3 + [(45.5, -122.9)]
    found = clusters.standstill_positions(points_frame(spark, places)).collect()
    counts = Counter(places)
    distinct = sorted(counts)
    names = {place: place for place in distinct}
    changed = True
    while changed:
        changed = False
        for a in distinct:
            name = min(names[b] for b in distinct if haversine(a, b) <= 25.0)
            if name < names[a]:
                names[a], changed = name, True
    totals, cells = Counter(), Counter((math.floor(a * 4448), math.floor(b * 3118)) for a, b in distinct)
    for place, count in counts.items():
        totals[names[place]] += count
    expected = sorted((*p, counts[p], cells[math.floor(p[0] * 4448), math.floor(p[1] * 3118)], *names[p], totals[names[p]])
                      for p in distinct)
    assert sorted(map(tuple, found)) == expected
    assert len(totals) > 2


def test_crowded_neighbours_are_decided_as_groups(spark):
    """Two made-up depots of 20,000 positions each, 26 metres apart: 400 million pairs, no link."""
    metre = 180 / math.pi / EARTH_RADIUS_M
    places = [(45.5 + metre * (y + k % 100 / 25), -122.6 + metre * (k // 100) / 50) for y in (0, 30) for k in range(20_000)]
    found = clusters.standstill_positions(points_frame(spark, places)).select("cluster_latitude", "cluster_points").distinct()
    assert sorted(r.cluster_points for r in found.collect()) == [20_000, 20_000]


def test_no_standstill_gives_no_cluster(spark):
    empty = points_frame(spark, [(45.5, -122.6)]).where("speed > 0")
    assert clusters.standstill_positions(empty).count() == clusters.stop_location_clusters(empty).count() == 0


def test_long_chains_take_few_rounds(spark, monkeypatch):
    """A made-up chain on which the smallest id would spread by one node a round: 0, 400, 399, ..., 1."""
    stored = []
    monkeypatch.setattr(clusters, "settle", lambda df: stored.append(df) or settle(df))
    chain = [0, *range(400, 0, -1)]
    ends = [*zip(chain, chain[1:]), (500, 501)]
    edges = spark.createDataFrame([*ends, *((b, a) for a, b in ends)], "src long, dst long")
    nodes = spark.createDataFrame([(n,) for n in [*chain, 500, 501, 600]], "node long")
    groups = {}
    for row in clusters.components(nodes, edges).collect():
        groups.setdefault(row.label, set()).add(row.node)
    assert sorted(map(sorted, groups.values())) == [sorted(chain), [500, 501], [600]]
    assert len(stored) < 60
