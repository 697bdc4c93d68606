"""Streaming jobs after a stop between their writes, and after revisions that empty a day."""

from __future__ import annotations

import datetime as dt
import os
import threading
import uuid
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroflux.plans.inputs import Inputs
from hydroflux.plans.jobs import shared_feature_store
from hydroflux.session import shared_dir
from hydroflux.sources.files import publish_folder, published_folder
from hydroflux.sources.tables import SCHEMAS
from hydroflux.streaming.jobs import FeatureRefreshJob, GaugeMeansJob, _envelope
from hydroflux.streaming.store import RainStore

UTC = dt.timezone.utc


def reading(day: int, value: float | None, loaded: int):
    return ("00000009", "00065", dt.datetime(2026, 1, day, 5, tzinfo=UTC), value, "P", dt.datetime(2026, 2, loaded, tzinfo=UTC))


def job_for(spark):
    sites = spark.createDataFrame([("00000009", 1, "lake", "lake")], "site_id string, network_id bigint, station string, role string")
    return GaugeMeansJob(spark, sites, os.path.join(shared_dir(spark), "stores-" + uuid.uuid4().hex[:8]))


def batch(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMAS["gauge_readings"])


def test_replay_after_a_stop_fills_the_derived_tables(spark):
    job = job_for(spark)
    rows = batch(spark, reading(1, 2.0, 1))
    job.store.upsert(rows, 0)  # the stop: committed, but nothing derived yet
    job.handle(rows, 0)
    assert [r["mean"] for r in job.hourly_means().collect()] == [2.0]
    assert job.current_conditions().count() == 1


def test_a_day_revised_to_missing_disappears(spark):
    job = job_for(spark)
    job.handle(batch(spark, reading(1, 2.0, 1), reading(2, 3.0, 1)), 0)
    job.handle(batch(spark, reading(2, None, 2)), 1)
    assert [r["mean"] for r in job.hourly_means().collect()] == [2.0]
    assert [r["value"] for r in job.current_conditions().collect()] == [2.0]


def test_a_stores_days_prune_its_folders(spark, capsys):
    job = job_for(spark)
    job.handle(batch(spark, reading(1, 2.0, 1), reading(2, 3.0, 1)), 0)
    job.store.state([dt.date(2026, 1, 1)]).explain()
    assert "PartitionFilters: [isnotnull(day" in capsys.readouterr().out
    assert job.store.state([dt.date(2026, 1, 1)]).where(F.col("day") == "2026-01-02").count() == 0


def test_the_reading_span_can_be_moved(spark):
    job = job_for(spark)
    late = ("00000009", "00065", dt.datetime(2026, 7, 1, tzinfo=UTC), 4.0, "P", dt.datetime(2026, 7, 2, tzinfo=UTC))
    spark.conf.set("spark.hydroflux.readings.until", "2027-01-01T00:00:00+00:00")
    try:
        job.handle(batch(spark, late), 0)
        assert job.hourly_means().count() == 1
    finally:
        spark.conf.unset("spark.hydroflux.readings.until")


def test_writers_of_a_shared_store_lose_no_row(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    want = sorted(map(str, Inputs(spark, root).features().collect()))
    for writers, ranges in ((3, 2), (1, 1)):
        assert sorted(map(str, shared_feature_store(spark, root, writers, ranges).collect())) == want


def test_published_folders_are_found_again(spark):
    log = os.path.join(shared_dir(spark), "published-" + uuid.uuid4().hex[:8])
    assert published_folder(spark, log) is None
    publish_folder(spark, log, "a")
    publish_folder(spark, log, "b")
    assert published_folder(spark, log) == "b"


def test_rain_of_a_batch_is_merged_in_as_many_parts_as_shuffles_have(spark, tmp_path):
    at = dt.datetime(2026, 1, 1)
    rows = [(n, "P1", at, at + dt.timedelta(hours=n), 1.0) for n in range(40)]
    decoded = spark.createDataFrame(rows, "fetch_id long, location_id string, fetched_at timestamp, ts_local timestamp_ntz, precip double")
    merged = RainStore(spark, str(tmp_path / "rain")).prepare(decoded)
    assert merged.count() == 40
    assert merged.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_feature_refresh_averages_the_stored_readings_once(spark, data_dir, monkeypatch, tmp_path):
    i = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    job = FeatureRefreshJob(spark, i.sites, i.rain_sites, i.networks, i.params, str(tmp_path / "work"))
    tables = {"g": i.readings, "r": i.rain_payloads, "f": i.forecast_payloads}
    batch = reduce(DataFrame.unionByName, [_envelope(rows, k, job.SOURCES) for k, rows in tables.items()])
    read, state = [], job.readings.state
    monkeypatch.setattr(job.readings, "state", lambda days=None: read.append(days) or state(days))
    job.handle(batch, 0)
    assert len(read) == 2                       # once to merge the batch, once for the hourly means
    assert job.table().count() == i.features().count() > 0
