"""Payloads are decoded only when they are one JSON value of the right type, and published unchanged."""

import json

from crumbline.operators import  stops
from crumbline.sources import crumbs

MESSAGE = "msg_id long, publish_time timestamp_ntz, payload string"


def decoded(spark, payloads):
    frame = spark.createDataFrame([(k, None, p) for k, p in enumerate(payloads)], MESSAGE)
    return [r for r in crumbs.decode_crumb_messages(frame).orderBy("msg_id").collect()]


def test_only_one_object_decodes(spark):
    good = ['{"METERS": 5}', ' {"METERS": 5}\n', '{"METERS": 5, "note": "} {"}', '{"METERS": 5, "x": {"y": [1]}}', "{}",
            '{"METERS": 5, "GPS_HDOP": NaN}']
    bad = ['{"METERS": 5} junk }', '{"METERS": 5} {"METERS": 6}', "{'METERS': 5}", '{"METERS": 5}, {"METERS": 6}',
           '{"METERS": 5}]}', '[{"METERS": 5}]', '"{}"', "", "null", "5", '{"METERS": 5', '{"METERS": 5,}']
    assert [r.decodable for r in decoded(spark, good + bad)] == [True] * len(good) + [False] * len(bad)
    files = spark.createDataFrame([(f"d/{k}.json", p) for k, p in enumerate(good + bad)], "file_path string, body string")
    rejected = {r.file_path for r in crumbs.rejected_files(files).collect()}
    # A file may also be an array.
    assert rejected == {f"d/{k + len(good)}.json" for k, p in enumerate(bad) if p != '[{"METERS": 5}]'}


def test_values_of_other_types_and_fractions_are_null(spark):
    days = ["20221207", "true", '{"a": "x:y"}', "[1]", "1.5", "NaN", '"20221207"', '"07DEC2022:00:00:00"', '""', "null"]
    found = [r.OPD_DATE for r in decoded(spark, [f'{{"OPD_DATE": {d}}}' for d in days])]
    assert found == [None] * 6 + ["20221207", "07DEC2022:00:00:00", "", None]
    meters = ['"5.0000000001"', "5.0000000001", "5.5", '"5.000"', "1.2e3", '" 7 "', "9223372036854775807", "true"]
    found = [r.METERS for r in decoded(spark, [f'{{"METERS": {m}}}' for m in meters])]
    assert found == [None, None, None, 5, 1200, 7, 9223372036854775807, None]


def test_incomplete_trip_rows_count_for_nothing(spark):
    """A row without direction or service key is dropped and makes no complete row ambiguous."""
    rows = [(1, "d", "5", "1", "2", "W", None), (1, "d", "5", "1", "2", "W", "0"), (1, "d", "6", "1", "2", None, "0")]
    typed = stops.typed_day_rows(spark.createDataFrame(
        rows, "page_id long, day_dir string, trip_id string, route_number string, vehicle_number string, "
              "service_key string, direction string"))
    assert [(r.trip_id, r.direction) for r in typed.collect()] == [(5, "0")]
