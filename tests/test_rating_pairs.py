"""Best breakpoints on planted curves, and nearest stages compared with a search over all of them."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from hydroflux.operators.rating import calibrate_best, median_breakpoint, nearest_pairs, selected_median

PAIRS = "site_id string, stage double, flow double"


def test_the_planted_breakpoint_is_found(spark):
    stages = [round(1 + 0.01 * k, 2) for k in range(400)]
    rows = [("planted", h, 30 * h**1.5 if h <= 1.7 else 2 * h**3.2) for h in stages]
    rows += [("scaled", h, 7 * q) for _, h, q in rows[:400]]
    rows += [("flat", h, 5.0) for h in (1.0, 2.0, 3.0, 4.0)] + [("few", h, h) for h in (1.0, 2.0, 3.0)] * 5
    got = {r.site_id: r for r in calibrate_best(spark.createDataFrame(rows, PAIRS)).collect()}
    best = got["planted"]
    assert best.breakpoint == 1.7 == got["scaled"].breakpoint and best.unexplained < 1e-12 < best.median_unexplained
    assert (best.low_a, best.low_b, best.high_a, best.high_b) == pytest.approx((30, 1.5, 2, 3.2))
    assert tuple(got["flat"])[1:] == pytest.approx((2.0, 5.0, 0.0, 5.0, 0.0, 4, 0.0, 0.0))
    assert tuple(got["few"])[1:] == (None, None, None, None, None, 15, None, None)
    assert calibrate_best(spark.createDataFrame([], PAIRS)).count() == 0


@pytest.mark.parametrize("bins", [2, 16, 4096])
def test_selected_medians_are_exact(spark, bins):
    rng = random.Random(bins)
    values = {"a": [rng.lognormvariate(0, 4) for _ in range(501)], "b": [rng.random() for _ in range(200)] + [1e6] * 3, "c": [2.0] * 7,
              "d": [1.0, 4.0], "e": [3.5], "f": [1.0, 1.0, math.nextafter(1.0, 2), math.nextafter(1.0, 2)]}
    pairs = spark.createDataFrame([(k, v, 1.0) for k, vs in values.items() for v in vs], PAIRS)
    got = {r.site_id: (r.breakpoint, r.pairs) for r in selected_median(pairs, bins=bins).collect()}
    assert got == {k: (statistics.median(v), len(v)) for k, v in values.items()}
    assert got == {r.site_id: (r.breakpoint, r.pairs) for r in median_breakpoint(pairs).collect()}
    assert selected_median(pairs.limit(0)).count() == 0


@pytest.mark.parametrize("minutes", [0, 15, 3000])
def test_nearest_stage_matches_a_full_search(spark, minutes):
    rng = random.Random(minutes)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for site in ("a", "b"):
        for series, n in (("lake_flow", 200), ("lake_height", 120)):
            for m in rng.sample(range(4 * 1440), n):
                rows.append((1, site, series, start + dt.timedelta(minutes=m, microseconds=rng.choice([0, 0, 1])), rng.choice([0.0, 1.0, 2.0, 3.0])))
    labelled = spark.createDataFrame(rows, "network_id bigint, site_id string, series string, instant timestamp, value double")
    reach = dt.timedelta(minutes=minutes)
    want = []
    for _, site, series, ts, flow in rows:
        stages = [(abs(t - ts), t, v) for _, s, kind, t, v in rows if s == site and kind == "lake_height" and v > 0]
        gap, at, stage = min(stages)
        if series == "lake_flow" and flow > 0 and gap <= reach:
            want.append((1, site, ts.replace(tzinfo=None), flow, at.replace(tzinfo=None), stage, (at - ts).total_seconds()))
    assert sorted(map(tuple, nearest_pairs(labelled, reach).collect())) == sorted(want)


def test_nearest_stages_are_sought_in_as_many_parts_as_shuffles_have(spark):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "a", f"rated_{kind}", at + dt.timedelta(days=day), 1.0) for day in range(9) for kind in ("flow", "height")]
    found = nearest_pairs(spark.createDataFrame(rows, "network_id long, site_id string, series string, instant timestamp, value double"))
    assert found.count() == 9
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
