"""Service-day and clock expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a service-day stamp such as ``07DEC2022:00:00:00``.
SERVICE_DATE_PATTERN = r"^[0-9]{2}[a-zA-Z]{3}[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"

MONTHS = "JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC"


def service_date(opd_date: Column) -> Column:
    """The day of an ``OPD_DATE`` stamp, ignoring its time part; null if not a real day.

    The month abbreviation is matched in any case. Rewriting a plain day as ``yyyy-m-dd`` and casting that
    is much faster than reading it by a pattern, which is left for other text.
    """
    day = F.substring_index(opd_date, ":", 1)
    at = F.call_function("locate", F.upper(F.substring(day, 3, 3)), F.lit(MONTHS))
    plain = (F.length(day) == 9) & (at % 3 == 1) & F.substring(day, 2, 1).between("0", "9")
    rewritten = F.concat_ws("-", F.substring(day, 6, 4), F.floor(at / 3) + 1, F.substring(day, 1, 2))
    return F.coalesce(F.when(plain, rewritten.try_cast("date")), F.try_to_date(day, "ddMMMyyyy"))


def valid_service_date(opd_date: Column) -> Column:
    """True when the stamp has the expected shape and names a real day."""
    return opd_date.rlike(SERVICE_DATE_PATTERN) & service_date(opd_date).isNotNull()


def day_plus_seconds(day: Column, seconds: Column) -> Column:
    """Midnight of ``day`` plus ``seconds``, as a zone-less timestamp.

    Offsets past 86400 roll into the following days.
    """
    return F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz"))


def event_timestamp(opd_date: Column, act_time: Column) -> Column:
    """Event time of a breadcrumb: its service day at midnight plus ``ACT_TIME``."""
    return day_plus_seconds(service_date(opd_date), act_time)


def seconds_to_clock(seconds: Column) -> Column:
    """Split seconds after midnight into zero-padded clock parts.

    Returns a struct of ``hours`` (24 is subtracted from 24 and above), ``minutes``,
    ``seconds``, ``next_day`` (at or past 86400) and ``hhmmss``.
    """
    hours = F.floor(seconds / 3600)
    hours = F.when(hours >= 24, hours - 24).otherwise(hours)
    hh = F.format_string("%02d", hours.cast("int"))
    mm = F.format_string("%02d", F.pmod(F.floor(seconds / 60), F.lit(60)).cast("int"))
    ss = F.format_string("%02d", F.pmod(seconds, F.lit(60)).cast("int"))
    return F.struct(
        hh.alias("hours"),
        mm.alias("minutes"),
        ss.alias("seconds"),
        (seconds >= 86400).alias("next_day"),
        F.concat(hh, mm, ss).alias("hhmmss"),
    )


def epoch_seconds(tstamp: Column) -> Column:
    """Seconds from 1970 to a zone-less timestamp, fractions cut off, whatever the session's time zone.

    Spark's own difference of two timestamps takes them as local times, which jump twice a year.
    """
    days = F.unix_date(F.to_date(tstamp)).cast("long")
    return days * 86_400 + F.hour(tstamp) * 3_600 + F.minute(tstamp) * 60 + F.second(tstamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from one zone-less timestamp to another."""
    return epoch_seconds(end) - epoch_seconds(start)
