"""Saved query dumps: aligned, pipe-separated text with a header, a rule and a footer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number as written in a dump, or one of the special values.
DECIMAL_PATTERN = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?Infinity|NaN)$"


def _number(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def dump_points(lines: DataFrame) -> DataFrame:
    """Data rows of the dumps, with the speed text kept.

    Within each dump the first and last lines are skipped (header and trailing empty
    line). Other lines are split on ``|``; lines with fewer than three fields, an empty
    speed, or a field that is not a decimal number are skipped.

    Columns: ``dump_name, line_no, longitude, latitude, speed, speed_text``.
    """
    bounds = lines.groupBy("dump_name").agg(
        F.min("line_no").alias("_first"), F.max("line_no").alias("_last"))
    parts = F.split(F.col("line"), r"\|")

    def field(i: int) -> Column:
        return F.regexp_replace(F.get(parts, i), r"^\s+|\s+$", "")

    body = (
        lines.join(bounds, "dump_name")
        .where((F.col("line_no") != F.col("_first")) & (F.col("line_no") != F.col("_last")))
        .select("dump_name", "line_no", F.size(parts).alias("_n"),
                field(0).alias("lon_text"), field(1).alias("lat_text"),
                field(2).alias("speed_text"))
        .where(F.col("_n") >= 3)
    )
    points = body.select(
        "dump_name", "line_no",
        _number(F.col("lon_text")).alias("longitude"),
        _number(F.col("lat_text")).alias("latitude"),
        _number(F.col("speed_text")).alias("speed"),
        "speed_text",
    )
    return points.where(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
        & F.col("speed").isNotNull()
    )


def result_dump_scan(lines: DataFrame) -> DataFrame:
    """``(dump_name, line_no, longitude, latitude, speed)`` of every data row."""
    return dump_points(lines).drop("speed_text")


# The data rows of the dumps as SQL over ``speed_dumps`` (DuckDB dialect).
DUMP_ROWS_SQL = r"""
WITH bounds AS (
  SELECT dump_name, min(line_no) AS first_no, max(line_no) AS last_no
  FROM speed_dumps GROUP BY dump_name
), fields AS (
  SELECT d.dump_name, d.line_no, string_split(d.line, '|') AS parts
  FROM speed_dumps d JOIN bounds b USING (dump_name)
  WHERE d.line_no <> b.first_no AND d.line_no <> b.last_no
), texts AS (
  SELECT dump_name, line_no,
         regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS lon_t,
         regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS lat_t,
         regexp_replace(parts[3], '^\s+|\s+$', '', 'g') AS speed_t
  FROM fields WHERE len(parts) >= 3
)
SELECT dump_name, line_no,
       CAST(lon_t AS DOUBLE) AS longitude, CAST(lat_t AS DOUBLE) AS latitude,
       CAST(speed_t AS DOUBLE) AS speed
FROM texts
WHERE regexp_matches(lon_t, '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?Infinity|NaN)$')
  AND regexp_matches(lat_t, '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?Infinity|NaN)$')
  AND regexp_matches(speed_t, '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?Infinity|NaN)$')
"""
