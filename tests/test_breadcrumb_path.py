"""The breadcrumb path (decode, validate, speeds) against a plain-Python brute-force version."""

from __future__ import annotations

import math
from collections import Counter

import bruteforce as bf
import pytest
from common import data_dir

from crumbline.operators import validation
from crumbline.plans.inputs import Inputs


def _key(row):
    ts, lat, lon, speed, trip = row
    s = speed if math.isinf(speed) else round(speed, 9)
    return (ts, lat, lon, s, trip)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_validation_matches_bruteforce(spark, folder):
    root = data_dir(folder)
    roster, recs = bf.load_inputs(root)
    expected = Counter(bf.reject_reason(r, roster) or "valid" for r in recs)
    got = {r["outcome"]: r["records"] for r in
           validation.outcome_counts(Inputs(spark, root).checked).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_breadcrumb_rows_match_bruteforce(spark, folder):
    root = data_dir(folder)
    roster, recs = bf.load_inputs(root)
    valid = [r for r in recs if bf.reject_reason(r, roster) is None]
    expected = Counter(_key(r) for r in bf.breadcrumb_rows(valid))
    rows = Inputs(spark, root).breadcrumbs.collect()
    got = Counter(_key((r.tstamp, r.latitude, r.longitude, r.speed, r.trip_id)) for r in rows)
    assert got == expected


def test_null_profile_matches_bruteforce(spark):
    root = data_dir("odd")
    _, recs = bf.load_inputs(root)
    expected = {k: sum(1 for r in recs if r[k] is None) for k in bf.FIELDS}
    got = {r["column_name"]: (r["missing"], r["records"]) for r in
           validation.null_profile(Inputs(spark, root).raw_records).collect()}
    assert got == {k: (v, len(recs)) for k, v in expected.items()}
