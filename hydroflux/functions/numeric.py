"""Numeric cleaning and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydroflux.config import NO_DATA


def nan_to_null(value: Column) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_missing(value: Column) -> Column:
    """True for null, NaN and the landed no-data sentinel."""
    return value.isNull() | F.isnan(value) | (value == F.lit(NO_DATA))


def has_number(value: Column) -> Column:
    """True for a value that is neither null nor NaN (the sentinel counts as a number)."""
    return value.isNotNull() & ~F.isnan(value)


def round_half_away(value: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero on the shortest decimal form
    of the double (2.675 gives 2.68)."""
    return F.round(value, places)


def text_to_double(text: Column) -> Column:
    """Number text to a double; text that is not a number (``Eqp``, empty) gives null."""
    return text.try_cast("double")
