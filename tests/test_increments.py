"""Loads that build on each other equal one load of everything, row for row."""

import random
from collections import Counter

import bruteforce
import pytest

from crumbline.plans import increments, queries
from crumbline.schemas import BREADCRUMB_COLUMNS, TRIP_COLUMNS

SCHEMA = ("EVENT_NO_TRIP long, EVENT_NO_STOP long, OPD_DATE string, VEHICLE_ID long, METERS long, ACT_TIME long, "
          "GPS_LONGITUDE double, GPS_LATITUDE double, GPS_SATELLITES double, GPS_HDOP double, service_date date")


def random_records(chance: random.Random, count: int) -> list[dict]:
    """Made-up records of few trips, seconds and places, so that points tie and come between others."""
    return [{"EVENT_NO_TRIP": chance.choice([-1, -1, 7, 8, chance.randrange(9, 40)]), "EVENT_NO_STOP": 1,
             "OPD_DATE": f"{chance.choice(['28FEB', '01mar', '02MAR'])}2026:00:00:00", "VEHICLE_ID": chance.randrange(1, 4),
             "METERS": chance.randrange(0, 5), "ACT_TIME": chance.choice([0, 5, 6, 7, 50, 86_399, 90_000]),
             "GPS_LONGITUDE": -122.5, "GPS_LATITUDE": 45.5 + chance.randrange(2) / 10, "GPS_SATELLITES": 5.0,
             "GPS_HDOP": 1.0} for _ in range(count)]


def bag(rows) -> Counter:
    return Counter(map(tuple, rows))


@pytest.mark.parametrize("seed", [1, 2])
def test_table_equals_one_load_after_every_load(spark, tmp_path, seed):
    chance = random.Random(seed)
    trips = spark.createDataFrame([(7, 1, 1, "Weekday", "Out")], ",".join(f"{c} string" if c in (
        "service_key", "direction") else f"{c} long" for c in TRIP_COLUMNS))
    tables = increments.IncrementalTables(spark, str(tmp_path), trips)
    everything, before, known = [], Counter(), {7}
    for load_id, count in enumerate([1, 12, 25, 3], 1):
        new = random_records(chance, count)
        everything += new
        rows = [(*r.values(), bruteforce.service_day(r["OPD_DATE"])) for r in new]
        tables.add(load_id, spark.createDataFrame(rows, SCHEMA))
        after = bag(bruteforce.breadcrumb_rows(everything))
        assert bag(tables.breadcrumbs().select(*BREADCRUMB_COLUMNS).collect()) == after
        trip_ids = {r["EVENT_NO_TRIP"] for r in new}
        found = tables.loads().where(f"load_id = {load_id}").drop("load_id").first()
        assert found.asDict() == {
            "records": count, "rows_added": (after - before).total(), "rows_removed": (before - after).total(),
            "rows_total": after.total(), "trips_inserted": len(trip_ids - known)}
        before, known = after, known | trip_ids
    # A repeated load changes nothing.
    tables.add(2, spark.createDataFrame(rows, SCHEMA))
    assert bag(tables.breadcrumbs().select(*BREADCRUMB_COLUMNS).collect()) == before
    assert sorted(r.trip_id for r in tables.trips().collect()) == sorted(known)


def test_point_of_a_trip_on_many_days_rewrites_only_changed_days(spark, tmp_path):
    """Only the new point's second, the next one and the trip's first one may change."""
    days = [f"{day:02d}MAR2026:00:00:00" for day in range(1, 9)]
    base = random_records(random.Random(0), 1)[0] | {"EVENT_NO_TRIP": -1}
    old = [base | {"OPD_DATE": day, "ACT_TIME": 100 * k, "METERS": 10 * k} for k, day in enumerate(days)]
    tables = increments.IncrementalTables(spark, str(tmp_path), spark.createDataFrame([], ",".join(f"{c} string" if c in (
        "service_key", "direction") else f"{c} long" for c in TRIP_COLUMNS)))
    for load_id, records in enumerate([old, [base | {"OPD_DATE": days[4], "ACT_TIME": 350, "METERS": 99}]], 1):
        tables.add(load_id, spark.createDataFrame(
            [(*r.values(), bruteforce.service_day(r["OPD_DATE"])) for r in records], SCHEMA))
    written = spark.read.parquet(f"{tmp_path}/breadcrumb").where("load_id = 2").select("service_date").distinct()
    assert [r[0].day for r in written.collect()] == [5]


def test_late_point_writes_no_unchanged_row(spark, tmp_path):
    """Only the new point's row and the next one's old and new speed are written, not their whole day."""
    base = random_records(random.Random(0), 1)[0] | {"EVENT_NO_TRIP": -1, "OPD_DATE": "01MAR2026:00:00:00"}
    old = [base | {"ACT_TIME": 100 * k, "METERS": 10 * k} for k in range(50)]
    tables = increments.IncrementalTables(spark, str(tmp_path), spark.createDataFrame([], ",".join(f"{c} string" if c in (
        "service_key", "direction") else f"{c} long" for c in TRIP_COLUMNS)))
    for load_id, records in enumerate([old, [base | {"ACT_TIME": 2050, "METERS": 207}]], 1):
        tables.add(load_id, spark.createDataFrame(
            [(*r.values(), bruteforce.service_day(r["OPD_DATE"])) for r in records], SCHEMA))
    assert spark.read.parquet(f"{tmp_path}/breadcrumb").where("load_id = 2").count() == 3
    assert tables.breadcrumbs().count() == 51
