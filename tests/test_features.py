"""Feature table rules on hand-built hourly series: grid, gaps, anchors, lags, fills, labels."""

from __future__ import annotations

import datetime as dt
import math

from hydroflux.operators import features as feat
from hydroflux.operators import training as tr

UTC = dt.timezone.utc
H0 = dt.datetime(2026, 3, 1, 0, tzinfo=UTC)


def labelled(spark, rows):
    """rows: (network_id, series, hour offset, minute, value)."""
    data = [(n, f"s{n}-{s}", s, H0 + dt.timedelta(hours=h, minutes=m), v) for n, s, h, m, v in rows]
    return spark.createDataFrame(data, "network_id bigint, site_id string, series string, instant timestamp, value double")


def hour(h):
    return (H0 + dt.timedelta(hours=h)).replace(tzinfo=None)


def empty_rain(spark):
    return spark.createDataFrame([], "network_id bigint, ts timestamp_ntz, precip_1 double, precip_2 double, "
                                     "precip_3 double, precip_4 double")


def empty_forecast(spark):
    return spark.createDataFrame([], "network_id bigint, ts timestamp_ntz, precip_expected_mm double")


def profile(spark, lake=True, rated=True):
    return spark.createDataFrame(
        [(1, 911.0, lake, rated, 3.2 if rated else None, 22.5, 2.05, 35.0, 2.15),
         (2, None, False, False, None, None, None, None, None)],
        "network_id bigint, crest double, has_lake boolean, has_rated boolean, breakpoint double, low_a double, "
        "low_b double, high_a double, high_b double")


def test_grid_gaps_anchors_and_windows(spark):
    rows = [(1, "rated_height", h, 0, 2.0 + h) for h in range(0, 10) if h not in (4, 5)]
    rows += [(1, "rated_height", 0, 30, 4.0)]                      # two readings in hour 0: mean 3.0
    rows += [(1, "headwater_height", h, 0, 10.0 + h) for h in range(0, 10)]
    rows += [(1, "outlet_height", 4, 0, 1.0)]                      # hour 4: one anchor present
    rows += [(1, "lake_height", 0, 0, 910.37), (1, "lake_height", 1, 0, 911.6025)]
    rows += [(2, "outlet_height", h, 0, 1.0) for h in (0, 3)]     # second network, interleaved
    gauges = feat.gauge_grid(labelled(spark, rows))
    grid = feat.feature_grid(gauges, empty_forecast(spark), empty_rain(spark), profile(spark))
    out = {(r["network_id"], r["ts"].hour): r for r in grid.collect()}
    assert len([k for k in out if k[0] == 1]) == 10 and len([k for k in out if k[0] == 2]) == 4
    r0, r1, r3, r5, r6 = out[(1, 0)], out[(1, 1)], out[(1, 3)], out[(1, 5)], out[(1, 6)]
    assert r0["rated_height"] == 3.0
    assert r0["headwater_trend"] == 0.0 and r1["headwater_trend"] == 1.0
    assert r3["headwater_height_3h_ago"] == 10.0 and r0["headwater_height_3h_ago"] is None
    assert r6["headwater_height_6h_ago"] == 10.0
    assert math.isclose(r0["lake_headroom"], 0.63, rel_tol=1e-9) and r1["lake_headroom"] == 0.0
    assert r3["lake_headroom"] is None                     # lake site present, value missing
    assert out[(2, 0)]["lake_headroom"] == 0.0             # no lake site
    assert r5["rated_flow_est"] == 0.0                     # missing stage gives zero flow
    assert out[(2, 0)]["rated_flow_est"] is None           # no rated site
    kept = {(r["network_id"], r["ts"].hour) for r in feat.drop_unobserved(grid).collect()}
    assert (1, 4) in kept and (1, 5) not in kept and (2, 1) not in kept and (2, 3) in kept


def test_saturation_window(spark):
    rain = spark.createDataFrame(
        [(1, (H0 + dt.timedelta(hours=h)).replace(tzinfo=None), 1.0 if h == 0 else 0.5, 0.0, 0.0, 0.0)
         for h in range(80)],
        "network_id bigint, ts timestamp_ntz, precip_1 double, precip_2 double, precip_3 double, precip_4 double")
    rows = [(1, "rated_height", h, 0, 3.0) for h in range(80)]
    grid = feat.feature_grid(feat.gauge_grid(labelled(spark, rows)), empty_forecast(spark), rain, profile(spark))
    sat = {r["ts"].replace(tzinfo=None): r["precip_1_saturation"] for r in grid.collect()}
    assert math.isclose(sat[hour(0)], 1.0) and math.isclose(sat[hour(71)], 1.0 + 71 * 0.5)
    assert math.isclose(sat[hour(72)], 72 * 0.5)              # hour 0 leaves the 72-row window


def test_gap_fill_and_labels(spark):
    rows = [(1, "rated_height", h, 0, float(h)) for h in (2, 3, 8)] + [(1, "outlet_height", h, 0, 1.0) for h in range(10)]
    rows += [(1, "midstream_flow", h, 0, 100.0 + h) for h in range(10)]
    grid = feat.feature_grid(feat.gauge_grid(labelled(spark, rows)), empty_forecast(spark), empty_rain(spark),
                             profile(spark))
    filled = {r["ts"].hour: r for r in tr.gap_fill(grid).collect()}
    assert filled[0]["rated_height"] == 2.0 and filled[5]["rated_height"] == 3.0 and filled[9]["rated_height"] == 8.0
    assert filled[0]["tributary_flow"] is None             # missing throughout stays missing
    labels = {r["ts"].hour: r for r in tr.horizon_labels(tr.gap_fill(grid)).collect()}
    assert labels[0]["target_midstream_flow_6h"] == 106.0 and labels[4]["target_midstream_flow_6h"] is None


def test_scoring_inputs_forward_only(spark):
    base = {"network_id": 1}
    cols = ["headwater_height", "tributary_flow", "rated_height", "headwater_height_3h_ago",
            "headwater_height_6h_ago", "tributary_flow_3h_ago", "tributary_flow_6h_ago", "precip_1", "precip_2",
            "precip_3", "precip_4", "precip_1_saturation", "seasonal_cycle", "lake_headroom",
            "midstream_flow", "rated_flow_est", "lake_height", "outlet_flow"]
    rows = []
    for h in range(3):
        r = dict(base, ts=(H0 + dt.timedelta(hours=h)).replace(tzinfo=None), **{c: float(h) for c in cols})
        rows.append(r)
    rows[2]["headwater_height"] = None                      # filled from hour 1
    rows[2]["lake_height"] = None                           # a target stays unfilled
    schema = "network_id bigint, ts timestamp_ntz, " + ", ".join(f"{c} double" for c in cols)

    def frame():
        return spark.createDataFrame([tuple(r[k] for k in ["network_id", "ts", *cols]) for r in rows], schema)

    out = tr.scoring_inputs(frame()).first()
    assert out["headwater_height"] == 1.0 and out["lake_height"] is None and out["rated_height"] == 2.0
    rows[0]["tributary_flow"] = rows[1]["tributary_flow"] = rows[2]["tributary_flow"] = None
    assert tr.scoring_inputs(frame()).count() == 0               # inputs still incomplete


def test_training_coverage_threshold(spark):
    rows = spark.createDataFrame([("midstream_flow",)] * 10 + [("lake_height",)] * 9, "target string")
    out = {r["target"]: (r["training_rows"], r["trained"]) for r in tr.training_coverage(rows).collect()}
    assert out == {"midstream_flow": (10, True), "lake_height": (9, False), "rated_flow_est": (0, False),
                   "outlet_flow": (0, False)}
