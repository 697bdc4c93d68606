"""Job-level properties on the smallest landed dataset."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from hydroflux.operators import features as feat
from hydroflux.plans import jobs
from hydroflux.plans.inputs import Inputs
from hydroflux.sources.files import read_input, read_series_csv

from compare import same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_csv_roundtrip_is_lossless(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    built = jobs.build_features(spark, root)
    back = jobs.series_csv_roundtrip(spark, root)
    assert back.schema == built.schema
    assert sorted(rows(back), key=str) == sorted(rows(built), key=str)


def test_missing_inputs(spark, data_dir, tmp_path):
    try:
        read_series_csv(spark, str(tmp_path / "absent"),
                        read_input(spark, os.path.join(data_dir, "sf0.001"), "networks").schema).count()
        raised = False
    except Exception:
        raised = True
    assert raised
    empty = read_input(spark, str(tmp_path), "rain_payloads", required=False)
    assert empty.count() == 0 and "body" in empty.columns


def test_features_without_observed_rain_have_zero_rain(spark, data_dir):
    i = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    no_rain = spark.createDataFrame([], i.rain_payloads.schema)
    i.__dict__["rain_payloads"] = no_rain
    out = i.features().agg(*[F.max(c).alias(c) for c in ("precip_1", "precip_4", "precip_1_saturation")]).first()
    assert tuple(out) == (0.0, 0.0, 0.0)


def test_rebuild_range_equals_full_build(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    full = jobs.build_features(spark, root)
    start, end = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    got = jobs.rebuild_feature_range(spark, root, start, end)
    want = full.where((F.col("ts") >= F.lit(start.replace(tzinfo=None)).cast("timestamp_ntz"))
                      & (F.col("ts") < F.lit(end.replace(tzinfo=None)).cast("timestamp_ntz")))
    ok, msg = same_rows(rows(got), rows(want))
    assert ok, msg


def test_utc_rain_changes_only_rain_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    i = Inputs(spark, root)
    keep = [c for c in feat.FEATURE_COLUMNS if not c.startswith("precip_")]
    ok, msg = same_rows(rows(i.features(utc_rain=True).select(*keep)), rows(i.features().select(*keep)))
    assert ok, msg


def test_features_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    a = rows(Inputs(spark, root).features())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        b = rows(Inputs(spark, root).features())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    ok, msg = same_rows(a, b)
    assert ok, msg


def test_refresh_cycle_resumes(spark, data_dir):
    from hydroflux.plans.refresh import STEPS, refresh_once
    from hydroflux.session import run_dir

    root = os.path.join(data_dir, "sf0.001")
    out = run_dir(spark, "refresh-test")
    log = refresh_once(spark, root, out, depth=3)
    assert [r["step"] for r in log.orderBy("finished_at").collect()] == list(STEPS)
    again = refresh_once(spark, root, out, depth=3)
    assert again.count() == len(STEPS)                 # nothing re-run, nothing logged twice
    docs = spark.read.text(os.path.join(out, "documents"))
    assert docs.count() >= 1


def test_results_do_not_depend_on_session_zone(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    checks = (jobs.build_features, jobs.hourly_series_mean, jobs.station_coverage, jobs.rain_utc_alignment,
              jobs.hourly_forecast_rain, jobs.pair_stage_flow)
    utc = {f.__name__: rows(f(spark, root)) for f in checks}
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        for f in checks:
            ok, msg = same_rows(rows(f(spark, root)), utc[f.__name__])
            assert ok, f"{f.__name__}: {msg}"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_windowed_rebuild_equals_full_build(spark, data_dir):
    from hydroflux.plans.rebuild import windowed_features

    for folder in ("sf0.01", "odd"):
        i = Inputs(spark, os.path.join(data_dir, folder))
        full = i.features()
        grid = i.gauges.groupBy("network_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        net = grid.orderBy("network_id").first()
        since = net["first"] + dt.timedelta(hours=30)
        start, end = since + dt.timedelta(hours=71), since + dt.timedelta(hours=71 + 200)
        ranges = spark.createDataFrame([(net["network_id"], start, end)],
                                       "network_id bigint, start timestamp_ntz, end timestamp_ntz")
        got = windowed_features(i, ranges, since.replace(tzinfo=dt.timezone.utc))
        want = full.where((F.col("network_id") == net["network_id"]) & (F.col("ts") >= F.lit(start))
                          & (F.col("ts") < F.lit(end)))
        assert want.count() > 0
        ok, msg = same_rows(rows(got), rows(want))
        assert ok, f"{folder}: {msg}"


def test_default_rebuild_reads_recent_data_only(spark, data_dir):
    from hydroflux.plans.rebuild import default_range, recent_default_range, windowed_features

    i = Inputs(spark, os.path.join(data_dir, "odd"))
    full = i.features()
    ranges, since = recent_default_range(i, full)
    assert since is not None
    got = windowed_features(i, ranges, since)
    last = default_range(i)
    want = full.join(last, "network_id").where((F.col("ts") >= F.col("start")) & (F.col("ts") < F.col("end"))).drop(
        "start", "end")
    ok, msg = same_rows(rows(got), rows(want))
    assert ok, msg
