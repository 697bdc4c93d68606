"""Forecasters per network: mergeable moments, the choice of penalty, and held-out errors on planted signals."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydroflux.operators import network_models as nm
from hydroflux.plans import jobs
from hydroflux.plans.inputs import Inputs


def test_moments_merge_in_any_split():
    values = np.random.default_rng(1).normal(900, 3, (500, 4))
    want = nm.moments_of(values)
    for cuts in ([100], [1, 2, 499], list(range(50, 500, 50))):
        got = nm.merged([nm.moments_of(v) for v in np.split(values, cuts)][::-1])
        assert got[0] == 500
        assert np.allclose(got[1], want[1], rtol=1e-12) and np.allclose(got[2], want[2], rtol=1e-9)


def test_ridge_without_penalty_is_least_squares():
    rng = np.random.default_rng(2)
    x = np.c_[rng.normal(0, 5, (300, 3)), np.full(300, 7.0)]
    y = x @ [1.0, -2.0, 0.5, 0.0] + 3 + rng.normal(0, 1, 300)
    moments = nm.moments_of(np.c_[x, y])
    intercept, weights = nm.ridge(moments, 0.0)
    want = np.linalg.lstsq(np.c_[x[:, :3], np.ones(300)], y, rcond=None)[0]
    assert np.allclose([*weights[:3], intercept], want) and weights[3] == 0
    assert nm.squared_error(moments, intercept, weights) == pytest.approx(((y - x @ weights - intercept) ** 2).sum())


@pytest.fixture(scope="module")
def planted(spark):
    """Networks 1 and 2 change by linear rules of their own, 3 at random, and 4 has too few rows."""
    rng = np.random.default_rng(3)
    rules = {1: (0.5, -0.2), 2: (-0.4, 0.3), 3: (0.0, 0.0)}
    rows = []
    for network, (a, b) in rules.items():
        for k in range(400):
            x, y, now = rng.uniform(0, 10), rng.uniform(0, 10), rng.uniform(50, 60)
            change = a * x + b * y if a else rng.normal()
            part = "fit" if k < 300 else "test" if k >= 320 else None
            rows.append((network, dt.datetime(2026, 1, 1) + dt.timedelta(hours=k), "lake_height", x, y, now + change, now, part))
    rows += [(4, dt.datetime(2026, 1, 1, k), "lake_height", 1.0, 1.0, 2.0, 1.0, "fit") for k in range(9)]
    return spark.createDataFrame(rows, "network_id bigint, ts timestamp_ntz, target string, x double, y double, label double, current double, part string")


def test_each_network_learns_its_own_rule(planted):
    models = nm.train_network_models(planted, ("x", "y")).cache()
    pairs = planted.select("network_id", "target").distinct().union(planted.limit(1).selectExpr("5L", "'outlet_flow'"))
    got = {r.network_id: r for r in nm.held_out_errors(planted, models, pairs, ("x", "y")).collect()}
    for network in (1, 2):
        assert got[network].fit_rows == 300 and got[network].test_rows == 80
        assert got[network].model_error < 0.01 * got[network].no_change_error
    assert got[3].model_error == pytest.approx(got[3].no_change_error, rel=0.05)
    assert tuple(got[4])[2:] == (9, 0, False, None, None) and tuple(got[5])[2:] == (0, 0, False, None, None)
    assert {(r.network_id, r.held_back, r.rows) for r in models.collect()} == {(k, h, 300 if h else 400) for k in (1, 2, 3) for h in (True, False)}
    now = planted.where("x > 5 and network_id = 1").limit(1).select("network_id", "ts", "x", "y", F.col("current").alias("lake_height"), "label")
    now = now.checkpoint()
    r = nm.network_forecasts(now, models, ("x", "y"), ("lake_height",)).first()
    assert r.forecast == pytest.approx(now.first().label, abs=0.05)


def test_every_network_and_target_is_reported(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = jobs.train_network_forecasters(spark, root).collect()
    networks = {r.network_id for r in jobs.dense_hourly_grid(spark, root).select("network_id").distinct().collect()}
    assert len(got) == 4 * len(networks) and {r.network_id for r in got} == networks
    assert all(r.trained == (r.fit_rows >= 10) and (r.model_error is None) == (not r.trained or r.test_rows == 0) for r in got)
    assert {r.target for r in jobs.network_forecasts(spark, root).collect()} <= {r.target for r in got}


def test_first_forecasts_build_the_features_once(spark, data_dir, monkeypatch):
    built, features = [], Inputs.features
    monkeypatch.setattr(Inputs, "features", lambda self: built.append(self.root) or features(self))
    # Another spelling of the folder has no forecasters yet.
    jobs.network_forecasts(spark, os.path.join(data_dir, "sf0.001", "."))
    assert len(built) == 1
