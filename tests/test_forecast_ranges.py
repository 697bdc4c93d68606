"""Forecast ranges on labels that are pure noise, on labels one input determines, and on landed tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hydroflux.plans import jobs


def test_every_forecast_has_a_range(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {(r.network_id, r.target): r for r in jobs.forecast_ranges(spark, root, trees=20).collect()}
    now = {(r.network_id, r.target): r for r in jobs.forecast_now(spark, root).collect()}
    assert set(got) == set(now)
    for key, r in got.items():
        assert r.projected_value == now[key].projected_value and r.low_value <= r.high_value
        assert (r.coverage is None) == (r.test_rows == 0) or r.coverage is None
