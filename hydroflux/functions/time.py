"""Time expressions that give the same answer whatever the session time zone is."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_clock(instant: Column) -> Column:
    """An instant (``timestamp``) as its UTC clock reading (``timestamp_ntz``).

    Epoch arithmetic on whole microseconds: the session time zone plays no part, so
    instants in a repeated autumn hour keep their own reading.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(EPOCH_NTZ))


def bucket_start(instant: Column, minutes: int = 60) -> Column:
    """Start of the left-closed bucket of ``minutes`` holding an instant, aligned to UTC
    midnight, as a UTC clock reading. ``minutes`` must divide one day."""
    if minutes <= 0 or (24 * 60) % minutes:
        raise ValueError(f"bucket width {minutes} min does not divide a day")
    width = minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(instant)
    return utc_clock(F.timestamp_micros(micros - F.pmod(micros, F.lit(width))))


def hour_start(instant: Column) -> Column:
    """UTC hour holding an instant, labelled by its start, as a UTC clock reading."""
    return bucket_start(instant, 60)


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with a UTC offset to an instant; unparseable text gives null."""
    return F.try_to_timestamp(text)


def parse_wall_clock(text: Column) -> Column:
    """ISO-8601 text without offset to a wall-clock ``timestamp_ntz``; no zone applied.
    Unparseable text gives null."""
    return text.try_cast("timestamp_ntz")


def wall_clock_to_utc(label: Column, zone: Column) -> Column:
    """A wall-clock label read in IANA ``zone`` as its UTC clock reading."""
    return F.convert_timezone(zone, F.lit("UTC"), label)


def local_label(utc_ntz: Column, zone: str) -> Column:
    """UTC clock reading shown on ``zone``'s clock as ``yyyy-MM-dd hh:mm AM``."""
    return F.date_format(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz), "yyyy-MM-dd hh:mm a")


def hours_later(ts: Column, hours: int) -> Column:
    """``ts`` plus a whole number of hours (same type as ``ts``)."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours))


def day_of_year(ts: Column) -> Column:
    """Day of the year, 1 on 1 January."""
    return F.dayofyear(ts)


def annual_sine(doy: Column) -> Column:
    """sin(2 pi d / 365); the divisor stays 365 in leap years."""
    return F.sin(F.lit(2.0 * math.pi) * doy / F.lit(365.0))


def ntz_hour(ts: Column) -> Column:
    """A ``timestamp_ntz`` truncated to its hour, field by field (no zone involved)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
