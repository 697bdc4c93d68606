"""Calibration: pairing, exact and approximate medians, power-law fits."""

from __future__ import annotations

import datetime as dt
import math
import os

from hydroflux.operators import rating as rt
from hydroflux.operators.rating import (approx_breakpoint, calibrate, fit_power_law, median_breakpoint,
                                        rating_curve_samples, rating_documents)
from hydroflux.plans import jobs
from hydroflux.plans.inputs import Inputs


def pairs_df(spark, rows):
    return spark.createDataFrame(
        [(s, dt.datetime(2025, 11, 1) + dt.timedelta(minutes=15 * i), h, q) for i, (s, h, q) in enumerate(rows)],
        "site_id string, ts timestamp, stage double, flow double")


def test_exact_median_odd_even_and_ties(spark):
    rows = [("a", h, 1.0) for h in (5.0, 1.0, 3.0)] + [("b", h, 1.0) for h in (1.0, 2.0, 2.0, 9.0)] + \
           [("c", h, 1.0) for h in (4.0, 1.0)]
    out = {r["site_id"]: (r["breakpoint"], r["pairs"]) for r in median_breakpoint(pairs_df(spark, rows)).collect()}
    assert out == {"a": (3.0, 3), "b": (2.0, 4), "c": (2.5, 2)}


def test_fit_recovers_known_power_law(spark):
    rows = [("a", h, 30.0 * h ** 2) for h in (1.0, 1.5, 2.0, 2.5, 3.0)]
    df = pairs_df(spark, rows).withColumn("segment", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("low"))
    r = fit_power_law(df).first()
    assert r["n"] == 5 and math.isclose(r["a"], 30.0, rel_tol=1e-9) and math.isclose(r["b"], 2.0, rel_tol=1e-9)


def test_calibrate_two_branches_and_degenerate_segments(spark):
    low = [("a", h, 20.0 * h ** 1.8) for h in (1.0, 1.2, 1.4, 1.6, 1.8)]
    high = [("a", h, 35.0 * h ** 2.2) for h in (2.5, 3.0, 3.5, 4.0)]
    flat = [("z", 2.0, 10.0), ("z", 2.0, 11.0), ("z", 2.0, 12.0)]  # one distinct stage
    single = [("s", 3.0, 50.0)]
    out = {r["site_id"]: r for r in calibrate(pairs_df(spark, low + high + flat + single)).collect()}
    a = out["a"]
    assert a["breakpoint"] == 1.8 and a["low_pairs"] == 5 and a["high_pairs"] == 4 and a["pairs"] == 9
    assert math.isclose(a["low_a"], 20.0, rel_tol=1e-9) and math.isclose(a["low_b"], 1.8, rel_tol=1e-9)
    assert math.isclose(a["high_a"], 35.0, rel_tol=1e-9) and math.isclose(a["high_b"], 2.2, rel_tol=1e-9)
    z = out["z"]
    assert z["low_pairs"] == 3 and z["high_pairs"] == 0 and z["low_a"] is None and z["high_a"] is None
    s = out["s"]
    assert s["pairs"] == 1 and s["low_a"] is None


def test_samples_and_documents(spark):
    rows = [("a", h, 30.0 * h ** 2) for h in (1.0, 2.0, 3.0, 4.0)]
    pairs = pairs_df(spark, rows)
    cal = calibrate(pairs)
    samples = rating_curve_samples(cal, pairs).orderBy("i").collect()
    assert len(samples) == 200 and samples[0]["stage"] == 1.0 and math.isclose(samples[-1]["stage"], 4.0)
    assert samples[0]["high_flow"] is not None
    import json
    doc = json.loads(rating_documents(cal).first()["doc"])
    assert set(doc) == {"piecewise_breakpoint", "low_flow", "high_flow"}
    assert math.isclose(doc["piecewise_breakpoint"], 2.5)


def test_approx_breakpoint_is_exact_lower_median_on_small_sites(spark):
    rows = [("a", float(h), 1.0) for h in (7, 3, 9, 1, 5, 2)] + [("b", float(h), 1.0) for h in range(1, 52)]
    out = {r["site_id"]: r["breakpoint"] for r in approx_breakpoint(pairs_df(spark, rows)).collect()}
    assert out == {"a": 3.0, "b": 26.0}


def test_normalize_rating_table(spark):
    from hydroflux.operators.rating import normalize_rating_table

    named = spark.createDataFrame([("a", 0.1, 1.5, 2.0)], "site_id string, SHIFT double, INDEP double, DEP double")
    assert tuple(normalize_rating_table(named).first()) == ("a", 1.5, 2.0)
    positional = spark.createDataFrame([("a", "1.5", "2.0")], "site_id string, h string, q string")
    assert tuple(normalize_rating_table(positional).first()) == ("a", 1.5, 2.0)


def test_a_stored_calibration_is_in_force(spark):
    stages = [1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5] * 4
    pairs = spark.createDataFrame([("a", h, 2.0 * h**1.5) for h in stages] + [("b", 1.0, 1.0)], "site_id string, stage double, flow double")
    landed = spark.createDataFrame([(s, None, "{}") for s in "abc"], "site_id string, updated_at timestamp, body string")
    files = rt.with_calibration(landed, rt.calibrate(pairs))
    assert {r["site_id"]: r["body"] == "{}" for r in files.collect()} == {"a": False, "b": True, "c": True}
    sites = spark.createDataFrame([("a", 1, "rated")], "site_id string, network_id bigint, role string")
    params = rt.effective_rating_params(sites, files)
    assert params.first()["from_file"]
    reading = spark.createDataFrame([(1, "a", "rated_height", dt.datetime(2026, 1, 1), 9.0)],
                                    "network_id bigint, site_id string, series string, instant timestamp, value double")
    assert math.isclose(rt.rated_flow_estimate(reading, params).first()["flow_est"], 54.0, rel_tol=1e-6)


def test_interpolation_in_a_published_table(spark):
    at = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    stages = [0.5, 1.0, 1.5, 2.0, 2.5, 4.0, 4.5, 2.5]
    readings = [(1, "a", at + dt.timedelta(hours=k), s, "rated_height") for k, s in enumerate(stages)]
    readings += [(1, "b", at, 2.0, "rated_height"), (1, "a", at, 2.0, "rated_flow")]
    labelled = spark.createDataFrame(readings, "network_id bigint, site_id string, instant timestamp, value double, series string")
    table = [("a", 4.0, 50.0), ("a", 1.0, 10.0), ("a", 1.0, 10.0), ("a", 2.0, 20.0), ("a", 2.0, 40.0), ("a", 3.0, None), ("a", 3.5, float("nan"))]
    official = spark.createDataFrame([(*r, 0.0) for r in table], "site_id string, indep double, dep double, shift double")
    got = sorted(rt.interpolated_flow(labelled, official).collect(), key=lambda r: (r.site_id, r.ts))
    assert [r.flow for r in got] == [None, 10.0, 20.0, 30.0, 35.0, 50.0, None, 35.0, None]


def test_published_ratings_stay_in_force(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    first, again = (sorted(tuple(r) for r in jobs.publish_ratings(spark, root).collect()) for _ in range(2))
    assert first == again and {r[-1] for r in first} <= {"calibration", "file", "default"}
    stored = rt.effective_rating_params(Inputs(spark, root).sites, jobs.published_ratings(spark, root)).drop("from_file")
    assert sorted(tuple(r) for r in stored.select("site_id", "network_id", *rt.PARAMS).collect()) == [r[:-1] for r in first]


def test_rating_history_counts_runs_per_site(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    by_site = {}
    for r in jobs.rating_shift_history(spark, root).collect():
        by_site.setdefault(r.site_id, []).append(r)
    for runs in by_site.values():
        runs.sort(key=lambda r: (r.fetched_at, r.fetch_id))
        assert [r.run for r in runs] == list(range(1, len(runs) + 1)) and runs[0].breakpoint_shift is None
        assert all(b.breakpoint_shift == b.breakpoint - a.breakpoint for a, b in zip(runs, runs[1:]))
