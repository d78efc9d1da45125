"""The fleet roster: one vehicle id per text line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A roster is a fixed list of a fleet's vehicles; past this many distinct ids it is
# joined by shuffle instead of being broadcast.
ROSTER_BROADCAST_LIMIT = 1_000_000


def roster_ids(lines: DataFrame) -> DataFrame:
    """Vehicle ids of the usable roster lines, as ``(line_no, vehicle_id)``.

    A line counts when, trimmed of spaces, tabs and line breaks, it is an optional
    minus sign and digits; leading zeros are ignored. Blank lines, comments and junk
    give no row, and an id listed twice gives two rows.
    """
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    return (
        lines.select("line_no", text.alias("text"))
        .where(F.col("text").rlike(r"^-?[0-9]+$"))
        .select("line_no", F.col("text").try_cast("bigint").alias("vehicle_id"))
        .where(F.col("vehicle_id").isNotNull())
    )


def distinct_roster(lines: DataFrame) -> DataFrame:
    """The roster as a set of vehicle ids, for membership tests."""
    return roster_ids(lines).select("vehicle_id").distinct()


# The usable roster lines as SQL over a ``fleet_roster`` table (DuckDB dialect).
ROSTER_IDS_SQL = r"""
SELECT line_no, TRY_CAST(t AS BIGINT) AS vehicle_id
FROM (SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM fleet_roster)
WHERE regexp_matches(t, '^-?[0-9]+$') AND TRY_CAST(t AS BIGINT) IS NOT NULL
"""
