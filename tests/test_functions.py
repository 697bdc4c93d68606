"""Scalar rules on hand-built rows: rating, calendar, headroom, labels, rounding."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from hydroflux.functions.numeric import round_half_away
from hydroflux.functions.rating import rated_flow
from hydroflux.functions.time import annual_sine, bucket_start, day_of_year, hours_later, local_label, utc_clock


def rate(spark, stages, b=3.2, low=(22.5, 2.05), high=(35.0, 2.15)):
    df = spark.createDataFrame([(s,) for s in stages], "h double")
    expr = rated_flow(F.col("h"), F.lit(b), F.lit(low[0]), F.lit(low[1]), F.lit(high[0]), F.lit(high[1]))
    return [r[0] for r in df.select(expr).collect()]


def test_rating_expected_values(spark):
    got = rate(spark, [2.9575, 3.165, 3.2225, 9.9475])
    want = [207.7678101444146, 238.75288741737182, 247.90330185805323, 2797.3867152358375]
    for g, w in zip(got, want):
        assert math.isclose(g, w, rel_tol=1e-9)


def test_rating_edge_cases(spark):
    # null, NaN-free zero and negative stages give 0; the breakpoint itself is on the low branch
    got = rate(spark, [None, 0.0, -1.0, 3.2])
    assert got[:3] == [0.0, 0.0, 0.0]
    assert math.isclose(got[3], 22.5 * 3.2 ** 2.05, rel_tol=1e-12)
    # a zero high coefficient uses the unscaled high branch (here 0)
    assert rate(spark, [5.0], high=(0.0, 2.15)) == [0.0]


def test_rating_continuous_at_breakpoint(spark):
    eps = 1e-9
    below, above = rate(spark, [3.2 - eps, 3.2 + eps])
    assert math.isclose(below, above, rel_tol=1e-6)


def test_seasonal_cycle(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 4, 1, 5),), (dt.datetime(2024, 12, 31, 0),)], "ts timestamp_ntz")
    rows = df.select(day_of_year(F.col("ts")).alias("d"), annual_sine(day_of_year(F.col("ts"))).alias("s")).collect()
    assert rows[0]["d"] == 91 and math.isclose(rows[0]["s"], 0.9999907397361901, rel_tol=1e-12)
    assert rows[1]["d"] == 366 and math.isclose(rows[1]["s"], math.sin(2 * math.pi * 366 / 365), rel_tol=1e-12)


def test_local_label_and_valid_time(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 4, 6, 1, 0),), (dt.datetime(2026, 1, 15, 18, 0),)],
                               "ts timestamp_ntz")
    rows = df.select(local_label(F.col("ts"), "America/Chicago").alias("l"), hours_later(F.col("ts"), 6).alias("v")).collect()
    assert rows[0]["l"] == "2026-04-05 08:00 PM"
    assert rows[0]["v"] == dt.datetime(2026, 4, 6, 7, 0)
    assert rows[1]["l"] == "2026-01-15 12:00 PM"


def test_round_half_away(spark):
    df = spark.createDataFrame([(2.675,), (593.0891087267918,), (-1.005,)], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    assert got == [2.68, 593.09, -1.01]


def test_time_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-11-02T01:15:00.000-05:00",)], "s string")
        row = df.select(utc_clock(F.to_timestamp("s")).alias("u"),
                        bucket_start(F.to_timestamp("s"), 60).alias("h"),
                        bucket_start(F.to_timestamp("s"), 1440).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["u"] == dt.datetime(2025, 11, 2, 6, 15)
    assert row["h"] == dt.datetime(2025, 11, 2, 6, 0)
    assert row["d"] == dt.datetime(2025, 11, 2, 0, 0)
