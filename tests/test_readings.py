"""Revision rule, validation and the idempotent keyed readings store."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from hydroflux.operators.readings import label_measures, labelled_readings, merge_readings, quarantine_readings
from hydroflux.plans import jobs
from hydroflux.streaming.store import ReadingStore

from compare import same_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 11, 10, 12, tzinfo=UTC)
SCHEMA = "site_id string, param_code string, ts timestamp, value double, qualifier string, loaded_at timestamp"


def sites(spark):
    return spark.createDataFrame(
        [("00000004", 1, "Rated Site", "rated", None, None, None), ("00000009", 1, "Other", "other", None, None, None)],
        "site_id string, network_id bigint, station string, role string, lat double, lon double, active_from timestamp")


def landed(spark):
    """Made-up landed rows covering each revision and validation rule."""
    nan = float("nan")
    later = T0 + dt.timedelta(hours=1)
    rows = [
        ("00000004", "00065", T0, 3.0, "P", T0),
        ("00000004", "00065", T0, 3.5, "A", later),          # revision wins
        ("00000004", "00065", T0, 3.5, "A", later),          # exact repeat
        ("00000004", "00060", T0, nan, "P", T0),             # NaN at the same landing time ...
        ("00000004", "00060", T0, 120.0, "P", T0),           # ... loses to a number
        ("00000004", "00065", T0 + dt.timedelta(minutes=15), 3.1, "P", T0),
        ("00000004", "00065", T0 + dt.timedelta(minutes=15), nan, "P", later),  # revised to missing
        ("00000004", "00065", T0 + dt.timedelta(minutes=30), -0.5, "Ice", T0),
        ("00000004", "00010", T0, 9.0, None, T0),            # other measure
        ("00000009", "00065", T0, 1.0, None, T0),            # 'other' role
        ("99999999", "00065", T0, 1.0, None, T0),            # not catalogued
        ("00000004", "00065", dt.datetime(1970, 1, 1, tzinfo=UTC), 2.0, None, T0),
        ("00000004", "00060", T0 + dt.timedelta(minutes=45), -999999.0, None, T0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_label_measures_rules(spark):
    out = {(r["series"], r["ts"]): r["value"] for r in label_measures(landed(spark), sites(spark)).collect()}
    assert out == {
        ("rated_height", dt.datetime(2025, 11, 10, 12, 0)): 3.5,
        ("rated_flow", dt.datetime(2025, 11, 10, 12, 0)): 120.0,
        ("rated_height", dt.datetime(2025, 11, 10, 12, 30)): -0.5,
    }


def test_quarantine_first_rule(spark):
    reasons = sorted(r["reason"] for r in quarantine_readings(landed(spark), sites(spark)).collect())
    assert reasons == ["missing_value", "missing_value", "missing_value", "negative_stage", "out_of_span",
                       "unknown_site"]


def test_merge_readings_versions(spark):
    out = {(r["site_id"], r["param_code"], r["ts"].replace(tzinfo=None)): (r["value"], r["versions"])
           for r in merge_readings(landed(spark)).collect()}
    t0 = T0.replace(tzinfo=None)
    assert out[("00000004", "00065", t0)] == (3.5, 2)
    assert out[("00000004", "00060", t0)] == (120.0, 1)
    assert out[("00000004", "00065", t0 + dt.timedelta(minutes=15))] == (None, 2)
    assert len(out) == 9


def test_store_is_split_independent_and_idempotent(spark):
    rows = landed(spark)
    whole = [tuple(r) for r in merge_readings(rows).collect()]
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "test-store-" + uuid.uuid4().hex[:8])
    store = ReadingStore(spark, path)
    later = T0 + dt.timedelta(hours=1)
    first = rows.where(F.col("loaded_at") < F.lit(later))
    second = rows.where(F.col("loaded_at") >= F.lit(later))
    store.upsert(first, 0)
    store.upsert(second, 1)
    store.upsert(second, 1)                     # replay of a committed batch is skipped
    store.upsert(first, 2)                      # the same rows again under a new id change nothing
    ok, msg = same_rows([tuple(r) for r in store.table().collect()], whole)
    assert ok, msg


def test_open_outages_run_to_the_networks_last_hour(spark):
    from hydroflux.operators.timeseries import series_outages

    hours = [("a", h) for h in (0, 1, 4)] + [("b", h) for h in (0, 9)]
    rows = [(1, s, "lake_height", dt.datetime(2026, 1, 1, h)) for s, h in hours]
    got = series_outages(spark.createDataFrame(rows, "network_id bigint, site_id string, series string, ts timestamp_ntz"))
    found = {(r["site_id"], r["gap_start"].hour, r["gap_end"] and r["gap_end"].hour, r["missing_hours"]) for r in got.collect()}
    assert found == {("a", 2, 4, 2), ("a", 5, None, 5), ("b", 1, 9, 8)}


def test_any_split_by_landing_time_gives_the_same_table(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    whole = jobs.merge_readings(spark, root, batches=1)
    path = str(tmp_path / "readings")
    split = jobs.merge_readings(spark, root, batches=4, path=path)
    assert split.exceptAll(whole).isEmpty() and whole.exceptAll(split).isEmpty()
    again = jobs.merge_readings(spark, root, batches=4, path=path)
    assert again.exceptAll(whole).isEmpty() and again.count() == whole.count()


def test_revisions_are_sorted_only_after_rows_are_dealt_out(spark):
    """No task sorts all the rows of the file part it reads."""
    plan = labelled_readings(landed(spark), F.broadcast(sites(spark)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.index("Sort [") < plan.index("Exchange hashpartitioning")


def test_a_store_without_versions_keeps_the_revision_in_force(spark, tmp_path):
    rows = landed(spark)
    store = ReadingStore(spark, str(tmp_path / "store"), versions=False)
    later = F.col("loaded_at") >= F.lit(T0 + dt.timedelta(hours=1))
    store.upsert(rows.where(later), 0)
    store.upsert(rows.where(~later), 1)
    got = store.state().select("site_id", "param_code", "ts", "r.value", "r.qualifier", "r.loaded_at")
    ok, msg = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in merge_readings(rows).drop("versions").collect()])
    assert ok, msg
