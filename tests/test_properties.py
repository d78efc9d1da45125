"""Property tests: speeds over random trips equal the brute-force version, whatever the
row order and partitioning; a replayed stream batch leaves the same tables."""

from __future__ import annotations

import math
from collections import Counter

import bruteforce as bf
from common import data_dir
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crumbline.operators import speed
from crumbline.plans.inputs import Inputs
from crumbline.schemas import BREADCRUMB_COLUMNS, CRUMB_FIELDS, RAW_CRUMB_SCHEMA
from crumbline.sources import roster
from crumbline.sources.tables import read_table
from crumbline.streaming.breadcrumbs import BreadcrumbStreamLoad

# Random valid records: few trips (one of them the catch-all -1), few seconds, so that
# repeats, same-second points and lone points all occur.
record = st.tuples(
    st.sampled_from([-1, 7, 8, 9]),
    st.integers(0, 6).map(lambda t: t * 10),
    st.integers(0, 5).map(lambda m: m * 25),
    st.sampled_from([45.5, 45.50001]),
    st.sampled_from([-122.6, -122.60001]),
    st.sampled_from(["01JAN2024:00:00:00", "02JAN2024:00:00:00"]),
)


def _key(row):
    ts, lat, lon, s, trip = row
    return (ts, lat, lon, s if math.isinf(s) else round(s, 9), trip)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=25), st.integers(1, 5))
def test_speeds_match_bruteforce(spark, records, partitions):
    rows = [(trip, 5, opd, 3001, m, t, lon, lat, 9.0, 0.8)
            for trip, t, m, lat, lon, opd in records]
    df = spark.createDataFrame(rows, RAW_CRUMB_SCHEMA).repartition(partitions)
    got = Counter(_key(tuple(r)) for r in speed.breadcrumb_rows(df).collect())
    valid = [dict(zip(CRUMB_FIELDS, r)) for r in rows]
    assert got == Counter(_key(r) for r in bf.breadcrumb_rows(valid))


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    root = data_dir("odd")
    messages = read_table(spark, root, "crumb_messages")
    ids = roster.roster_ids(read_table(spark, root, "fleet_roster"))
    loader = BreadcrumbStreamLoad(spark, f"{scratch_dir}/tables", ids,
                                  read_table(spark, root, "trip_store"))
    first, second = messages.randomSplit([0.5, 0.5], seed=3)
    loader.process(first, 0)
    loader.process(second, 1)
    loader.process(second, 1)
    expected = Inputs(spark, root, use_files=False).breadcrumbs
    cols = BREADCRUMB_COLUMNS
    assert (sorted(tuple(r[c] for c in cols) for r in loader.breadcrumbs().collect())
            == sorted(tuple(r[c] for c in cols) for r in expected.collect()))
