"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Words of a text, in order: maximal runs of anything but ASCII white space.

    A null text has none.
    """
    found = F.array_remove(F.split(text, SPACES), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def ascii_lower(text: Column) -> Column:
    """The text with A-Z, and nothing else, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row.

    Inside a higher-order function an outer expression is evaluated again for every
    element; binding it to a lambda variable first keeps the work linear.
    """
    return F.transform(F.array(value), body)[0]
