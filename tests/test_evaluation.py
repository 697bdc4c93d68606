"""Forecast accuracy, travel times and change forecasters against plain restatements; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from hydroflux.config import TARGETS
from hydroflux.operators.rain import rain_forecast_accuracy
from hydroflux.operators.timeseries import upstream_travel_time
from hydroflux.plans import jobs

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2025, 11, 1)


def test_forecast_rain_against_observed(spark):
    entries = [
        # fetch, network, hours from issue to start, pos, duration, expected
        (1, 1, 1, 0, 2, 3.0),       # observed 0 + 1
        (1, 1, 1, 1, 2, 3.0),       # the same interval twice counts twice
        (1, 1, 25, 2, 1, 0.0),      # next day, a miss
        (1, 1, 26.5, 3, 2, 1.0),    # starts at half past: the hours 27 and 28, both dry
        (1, 1, 29, 4, 2, 1.0),      # hour 30 has no value
        (1, 1, -1, 5, 1, 0.0),      # began before it was issued
        (1, 1, 2, 6, 0, 1.0), (1, 1, 2, 7, 1, None), (1, 1, None, 8, 1, 1.0), (2, 2, 1, 0, 1, 1.0),
    ]
    issued = START.replace(tzinfo=dt.timezone.utc)
    rows = [(f, n, issued, p, None if h is None else START + h * HOUR, d, mm) for f, n, h, p, d, mm in entries]
    entries = spark.createDataFrame(rows, "fetch_id bigint, network_id bigint, issued_at timestamp, pos int, "
                                          "valid_start timestamp_ntz, duration_hours int, precip_mm double")
    rain = [(1, "a", 1, START + h * HOUR, mm) for h, mm in {-1: 0.0, 1: 0.0, 2: 1.0, 25: 2.0, 27: 0.0, 28: 0.0, 29: 0.0}.items()]
    rain = spark.createDataFrame(rain + [(1, "b", 2, START + HOUR, 9.0)],
                                 "network_id bigint, location_id string, slot int, ts timestamp_ntz, precip double")
    got = {r.lead_day: tuple(r)[3:] for r in rain_forecast_accuracy(entries, rain).collect()}
    assert got == {
        -1: (1, 0.0, 0.0, 0.0, 0, 0, 0),
        0: (2, 6.0, 2.0, 2.0, 2, 0, 0),
        1: (2, 1.0, 2.0, 1.5, 0, 1, 1),
    }


def test_travel_time_finds_the_delay(spark):
    rng = np.random.default_rng(3)
    wave = np.cumsum(rng.normal(size=80))
    up = [None if k == 40 else float(v) for k, v in enumerate(wave)]
    rows = [(1, START + k * HOUR, up[k], 5.0, float(wave[k - 4]) * 3 if k >= 4 else None) for k in range(80)]
    rows += [(2, START, 1.0, None, 1.0)]
    gauges = spark.createDataFrame(rows, "network_id bigint, ts timestamp_ntz, high double, steady double, low double")
    got = upstream_travel_time(gauges, 6, ("high", "steady"), ("low",)).collect()
    assert len(got) == 2 * 2 * 7
    assert [(r.network_id, r.upstream, r.lag_hours) for r in got if r.best] == [(1, "high", 4)]
    for r in got:
        pairs = [(up[k - r.lag_hours], rows[k][4]) for k in range(r.lag_hours, 80)] if r.network_id == 1 else []
        pairs = [p for p in pairs if None not in p]
        if r.upstream == "high" and r.network_id == 1:
            assert r.hours == len(pairs) and r.correlation == pytest.approx(np.corrcoef(*zip(*pairs))[0, 1], abs=1e-9)
        else:
            assert r.correlation is None


def test_change_forecasters_are_compared_and_saved(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = {r.target: r for r in jobs.train_change_forecasters(spark, root, depth=3, trees=3).collect()}
    assert set(got) == set(TARGETS)
    for r in got.values():
        assert (r.change_error is None) == (r.fit_rows < 10 or not r.test_rows)
    assert any(r.change_error is not None for r in got.values())


def test_skill_builds_the_features_once(spark, data_dir):
    """Errors are taken from written features; the readings are not read again for them."""
    skill = jobs.forecast_skill(spark, os.path.join(data_dir, "sf0.001"), hours=24, depth=1)
    assert skill.count() and not [f for f in skill.inputFiles() if "gauge_readings" in f]
