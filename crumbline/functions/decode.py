"""Decoding of stop-event trip codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_service_key(key: Column) -> Column:
    """W and M mean Weekday, S Saturday, U Sunday; other values stay as they are."""
    return (
        F.when(key.isin("W", "M"), F.lit("Weekday"))
        .when(key == "S", F.lit("Saturday"))
        .when(key == "U", F.lit("Sunday"))
        .otherwise(key)
    )


def decode_direction(direction: Column) -> Column:
    """0 means Out and 1 Back (as numbers, so ``0.0`` counts); others stay as text."""
    number = direction.cast("string").try_cast("double")
    return (
        F.when(number == 0, F.lit("Out"))
        .when(number == 1, F.lit("Back"))
        .otherwise(direction.cast("string"))
    )
