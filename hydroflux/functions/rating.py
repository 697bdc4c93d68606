"""The two-branch power-law rating: water level (stage) to flow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rated_flow(stage: Column, breakpoint: Column, low_a: Column, low_b: Column,
               high_a: Column, high_b: Column) -> Column:
    """Flow for ``stage`` under a rating with breakpoint ``b``; the first matching case wins.

    - stage null or <= 0: 0
    - stage <= b: low_a * stage^low_b
    - high_a * b^high_b = 0: high_a * stage^high_b
    - otherwise the high branch scaled to meet the low branch at b:
      high_a * stage^high_b * (low_a * b^low_b) / (high_a * b^high_b)
    """
    high_at_break = high_a * F.pow(breakpoint, high_b)
    low_at_break = low_a * F.pow(breakpoint, low_b)
    high = high_a * F.pow(stage, high_b)
    return (
        F.when(stage.isNull() | (stage <= 0), F.lit(0.0))
        .when(stage <= breakpoint, low_a * F.pow(stage, low_b))
        .when(high_at_break == 0, high)
        .otherwise(high * low_at_break / high_at_break)
    )


def power_branch(stage: Column, a: Column, b: Column) -> Column:
    """One unadjusted branch, a * stage^b."""
    return a * F.pow(stage, b)
