"""Removal of breadcrumbs that repeat a vehicle's report of the same second."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.functions.times import service_date

# Order that picks the kept record of a redundant group: the smallest wins.
KEEP_ORDER = ("METERS", "GPS_LATITUDE", "GPS_LONGITUDE", "EVENT_NO_TRIP", "EVENT_NO_STOP",
              "GPS_SATELLITES", "GPS_HDOP", "OPD_DATE")


def drop_redundant(valid: DataFrame) -> DataFrame:
    """One record per ``(VEHICLE_ID, service day, ACT_TIME)``: the smallest by ``KEEP_ORDER``.

    The minimum is an aggregate computed partially on each task, so a vehicle that
    reports the same second very many times never gathers in one task.
    """
    kept = valid.groupBy(
        "VEHICLE_ID", service_date(F.col("OPD_DATE")).alias("service_date"), "ACT_TIME"
    ).agg(F.min(F.struct(*KEEP_ORDER)).alias("k"))
    return kept.select(
        "VEHICLE_ID", "service_date", "ACT_TIME",
        "k.EVENT_NO_TRIP", "k.EVENT_NO_STOP", "k.OPD_DATE", "k.METERS",
        "k.GPS_LONGITUDE", "k.GPS_LATITUDE", "k.GPS_SATELLITES", "k.GPS_HDOP",
    )


def as_records(deduplicated: DataFrame) -> DataFrame:
    """Deduplicated rows back in raw record shape, for the speed computation."""
    return deduplicated.drop("service_date")
