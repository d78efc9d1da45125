"""Data-rule boundaries and JSON typing of raw breadcrumbs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from crumbline.functions.parse import parse_crumb_objects
from crumbline.operators import validation
from crumbline.schemas import CRUMB_FIELDS, RAW_CRUMB_SCHEMA

# A valid breadcrumb made up for the tests.
VALID = {"EVENT_NO_TRIP": 200010105, "EVENT_NO_STOP": 200010106, "OPD_DATE": "05JAN2024:00:00:00",
         "VEHICLE_ID": 3001, "METERS": 1200, "ACT_TIME": 30000, "GPS_LONGITUDE": -122.65,
         "GPS_LATITUDE": 45.51, "GPS_SATELLITES": 9.0, "GPS_HDOP": 0.8}

CASES = [
    ({}, None),
    ({"VEHICLE_ID": None}, "check_required_fields"),
    ({"GPS_HDOP": None}, "check_required_fields"),
    ({"VEHICLE_ID": 99999}, "check_vehicle_id"),
    ({"METERS": 0}, None),
    ({"METERS": -1}, "check_meters"),
    ({"GPS_LONGITUDE": -124.0}, None),
    ({"GPS_LONGITUDE": -122.0}, None),
    ({"GPS_LONGITUDE": -124.000001}, "check_longitude"),
    ({"GPS_LONGITUDE": -121.999999}, "check_longitude"),
    ({"GPS_LATITUDE": 45.0}, None),
    ({"GPS_LATITUDE": 46.0}, None),
    ({"GPS_LATITUDE": 44.999999}, "check_latitude"),
    ({"GPS_LATITUDE": 46.000001}, "check_latitude"),
    ({"GPS_HDOP": 20.0, "GPS_SATELLITES": 0.0}, None),
    ({"GPS_HDOP": 25.0, "GPS_SATELLITES": 2.0}, None),
    ({"GPS_HDOP": 20.1, "GPS_SATELLITES": 1.0}, "check_gps_quality"),
    ({"EVENT_NO_TRIP": 1}, None),
    ({"EVENT_NO_TRIP": -1}, None),
    ({"EVENT_NO_TRIP": 0}, "check_trip_number"),
    ({"EVENT_NO_STOP": -1}, None),
    ({"EVENT_NO_STOP": 0}, "check_stop_number"),
    ({"OPD_DATE": "05jan2024:12:34:56"}, None),
    ({"OPD_DATE": "2024-01-05"}, "check_service_date"),
    ({"OPD_DATE": "31FEB2023:00:00:00"}, "check_service_date"),
    ({"ACT_TIME": 0}, None),
    ({"ACT_TIME": 172799}, None),
    ({"ACT_TIME": -1}, "check_act_time"),
    ({"ACT_TIME": 172800}, "check_act_time"),
    ({"METERS": -1, "GPS_LATITUDE": 50.0}, "check_meters"),
]


def test_rule_boundaries(spark):
    rows = []
    for change, _ in CASES:
        rec = {**VALID, **change}
        rows.append(tuple(rec[f] for f in CRUMB_FIELDS))
    df = spark.createDataFrame(rows, RAW_CRUMB_SCHEMA).withColumn(
        "case", F.monotonically_increasing_id())
    roster = spark.createDataFrame([(3001,), (3002,)], "vehicle_id bigint")
    got = validation.validate(df, roster).orderBy("case").select("reject_reason").collect()
    assert [r[0] for r in got] == [expected for _, expected in CASES]


# Payloads made up for the tests, each paired with the typed fields it must give.
def _payload(**changes):
    rec = {**VALID}
    for key, value in changes.items():
        if value is ...:
            rec.pop(key)
        else:
            rec[key] = value
    return json.dumps(rec)


PAYLOADS = [
    (_payload(), True, {"VEHICLE_ID": 3001, "METERS": 1200}),
    (_payload(VEHICLE_ID="3001"), True, {"VEHICLE_ID": 3001}),
    (_payload(METERS=1200.0), True, {"METERS": 1200}),
    (_payload(METERS=12.5), True, {"METERS": None}),
    (_payload(METERS="1.2e3"), True, {"METERS": 1200}),
    (_payload(GPS_HDOP="0.8"), True, {"GPS_HDOP": 0.8}),
    (_payload(ACT_TIME=...), True, {"ACT_TIME": None}),
    (_payload(EXTRA={"a": [1, 2]}, NOTE="free text"), True, {"METERS": 1200}),
    (_payload(OPD_DATE="05Jan2024:00:00:00"), True, {"OPD_DATE": "05Jan2024:00:00:00"}),
    (_payload(METERS=True), True, {"METERS": None}),
    (_payload().replace('"GPS_LATITUDE": 45.51', '"GPS_LATITUDE": NaN'), True,
     {"GPS_LATITUDE": None}),
    (_payload().replace('"METERS": 1200', '"METERS": NaN'), True, {"METERS": None, "ACT_TIME": 30000}),
    (_payload().replace('"GPS_HDOP": 0.8', '"GPS_HDOP": Infinity'), True,
     {"GPS_HDOP": float("inf")}),
    ("  " + _payload() + "\n", True, {"VEHICLE_ID": 3001}),
    (_payload()[:60], False, {}),
    ("", False, {}),
    ("null", False, {}),
    ("[" + _payload() + "]", False, {}),
    ('"text"', False, {}),
]


@pytest.mark.parametrize("payload,decodable,fields", PAYLOADS)
def test_payload_typing(spark, payload, decodable, fields):
    df = spark.createDataFrame([(payload,)], "payload string")
    row = parse_crumb_objects(df, "payload").collect()[0]
    assert row["decodable"] is decodable
    for key, value in fields.items():
        assert row[key] == value, key
    if not decodable:
        assert all(row[f] is None for f in CRUMB_FIELDS)


def test_filtered_parse_keeps_fallback_values(spark):
    # A made-up record whose METERS needs the text fallback; a filter on another field
    # is applied over the parse and must not change how METERS is read.
    df = spark.createDataFrame([(_payload(METERS="1200"),), (_payload(EVENT_NO_TRIP=5),)],
                               "payload string")
    parsed = parse_crumb_objects(df, "payload")
    row = parsed.where(F.col("EVENT_NO_TRIP") == 200010105).select("METERS").collect()
    assert [r["METERS"] for r in row] == [1200]
