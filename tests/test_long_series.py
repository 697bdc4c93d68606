"""Features, fills and labels of series cut into chunks equal those of whole series."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hydroflux.operators import long_series
from hydroflux.operators.training import gap_fill, horizon_labels
from hydroflux.plans.inputs import Inputs

from compare import same_rows


@pytest.fixture
def chunked(spark):
    def run(rows, make):
        spark.conf.set("spark.hydroflux.series.chunkRows", str(rows))
        try:
            return [tuple(r) for r in make().collect()]
        finally:
            spark.conf.unset("spark.hydroflux.series.chunkRows")

    return run


@pytest.mark.parametrize("rows", [1, 7, 64, 10_000])
def test_fills_and_labels_match_whole_series(spark, chunked, monkeypatch, rows):
    monkeypatch.setattr(long_series, "PERIOD_DAYS", 2)
    rng = random.Random(rows)
    start = dt.datetime(2025, 12, 25)
    table = [(n, start + dt.timedelta(hours=k), *(rng.random() if rng.random() < p else None for p in (0.6, 0.03, 0.3, 0.0)))
             for n, size in ((1, 300), (2, 40), (3, 1)) for k in sorted(rng.sample(range(2 * size), size))]
    df = spark.createDataFrame(
        table, "network_id bigint, ts timestamp_ntz, midstream_flow double, rated_flow_est double, lake_height double, outlet_flow double")
    for make in (lambda: gap_fill(df), lambda: horizon_labels(gap_fill(df))):
        ok, why = same_rows(chunked(rows, make), [tuple(r) for r in make().collect()], rel=0, abs_tol=0)
        assert ok, why


@pytest.mark.parametrize("rows", [50, 500])
def test_features_match_whole_series(spark, data_dir, chunked, rows):
    def make():
        return Inputs(spark, f"{data_dir}/sf0.001").features()

    ok, why = same_rows(chunked(rows, make), [tuple(r) for r in make().collect()], rel=1e-12)
    assert ok, why
