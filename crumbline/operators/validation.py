"""Breadcrumb data rules.

Each rule states when a record is kept. Rules run in a fixed order and a record is
rejected with the name of the first rule it fails; a rule that cannot be evaluated
(a null input) counts as failed, so nothing slips through on a null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.functions.times import valid_service_date
from crumbline.operators.joins import broadcast_if_small
from crumbline.schemas import CRUMB_FIELDS

RULE_NAMES = (
    "check_required_fields",
    "check_vehicle_id",
    "check_meters",
    "check_longitude",
    "check_latitude",
    "check_gps_quality",
    "check_trip_number",
    "check_stop_number",
    "check_service_date",
    "check_act_time",
)


@dataclass(frozen=True)
class RuleBounds:
    """Thresholds of the data rules; bounds are inclusive."""

    min_longitude: float = -124.0
    max_longitude: float = -122.0
    min_latitude: float = 45.0
    max_latitude: float = 46.0
    max_hdop: float = 20.0
    min_satellites: float = 2.0
    min_act_time: int = 0
    max_act_time: int = 172799


def rule_columns(bounds: RuleBounds = RuleBounds(),
                 in_roster: Column | None = None) -> list[tuple[str, Column]]:
    """The ordered ``(name, keep-condition)`` pairs over the typed raw fields."""
    c = F.col
    roster_rule = in_roster if in_roster is not None else c("_in_roster")
    return [
        ("check_required_fields",
         F.greatest(*[c(name).isNull() for name in CRUMB_FIELDS]) == F.lit(False)),
        ("check_vehicle_id", roster_rule),
        ("check_meters", c("METERS") >= 0),
        ("check_longitude",
         c("GPS_LONGITUDE").between(bounds.min_longitude, bounds.max_longitude)),
        ("check_latitude",
         c("GPS_LATITUDE").between(bounds.min_latitude, bounds.max_latitude)),
        ("check_gps_quality",
         ~((c("GPS_HDOP") > bounds.max_hdop) & (c("GPS_SATELLITES") < bounds.min_satellites))),
        ("check_trip_number", c("EVENT_NO_TRIP") != 0),
        ("check_stop_number", c("EVENT_NO_STOP") != 0),
        ("check_service_date", valid_service_date(c("OPD_DATE"))),
        ("check_act_time", c("ACT_TIME").between(bounds.min_act_time, bounds.max_act_time)),
    ]


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is not true, or null."""
    return F.coalesce(
        *[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    )


def validate(records: DataFrame, roster: DataFrame,
             bounds: RuleBounds = RuleBounds()) -> DataFrame:
    """Add ``reject_reason`` to typed raw records: null when valid, else the first rule failed.

    ``roster`` holds the known ``vehicle_id`` values. It is joined to the records as a
    broadcast when its distinct ids are few enough (a fleet list is small and fixed),
    otherwise by shuffle; either way every record keeps exactly one output row.
    """
    ids = roster.select(F.col("vehicle_id").alias("_roster_id")).distinct()
    ids = broadcast_if_small(ids.withColumn("_in_roster", F.lit(True)))
    joined = records.join(ids, records["VEHICLE_ID"] == ids["_roster_id"], "left")
    rules = rule_columns(bounds, F.coalesce(F.col("_in_roster"), F.lit(False)))
    return joined.withColumn("reject_reason", first_failure(rules)).drop(
        "_roster_id", "_in_roster")


def valid_records(checked: DataFrame) -> DataFrame:
    """Records that pass every rule."""
    return checked.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_records(checked: DataFrame) -> DataFrame:
    """Records that fail a rule, with the rule's name."""
    return checked.where(F.col("reject_reason").isNotNull())


def outcome_counts(checked: DataFrame) -> DataFrame:
    """One row per outcome (``valid`` or a rule name) with its record count."""
    return (
        checked.groupBy(F.coalesce(F.col("reject_reason"), F.lit("valid")).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def null_profile(records: DataFrame) -> DataFrame:
    """Missing values per breadcrumb field, with the total record count on every row.

    One aggregation pass computes all counts; the row per field comes from unpivoting
    that single result row.
    """
    counts = records.agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col(name).isNull()).alias(name) for name in CRUMB_FIELDS],
    )
    return counts.unpivot(
        "records", list(CRUMB_FIELDS), "column_name", "missing"
    ).select("column_name", F.col("missing").cast("bigint"), F.col("records").cast("bigint"))
