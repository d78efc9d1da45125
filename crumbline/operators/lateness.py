"""How late breadcrumb messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.functions.times import day_plus_seconds, seconds_between, service_date


def late_breadcrumb_report(valid_messages: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per service day: messages, late messages and the largest delay in hours.

    ``valid_messages`` are valid records that keep their message's ``publish_time``.
    A message is late when it was published on or after midnight ``late_after_days``
    days after its service day; the delay is publish time minus event time.
    """
    day = service_date(F.col("OPD_DATE"))
    rows = valid_messages.select(
        day.alias("service_date"),
        "publish_time",
        day_plus_seconds(day, F.col("ACT_TIME")).alias("event_ts"),
    )
    late_from = F.date_add(F.col("service_date"), late_after_days).cast("timestamp_ntz")
    delay_s = seconds_between(F.col("event_ts"), F.col("publish_time")) + (
        F.extract(F.lit("SECOND"), "publish_time") - F.second("publish_time")).cast("double")
    return rows.groupBy("service_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("publish_time") >= late_from).alias("late_messages"),
        (F.max(delay_s) / 3600.0).alias("max_delay_hours"),
    )
