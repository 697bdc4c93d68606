"""Keyed tables on plain parquet with idempotent, resumable upserts.

A store keeps one row per key in a table by day (:mod:`hydroflux.sources.day_table`). An upsert
merges the batch into the days it touches and replaces only those; rows and batch id take
effect together. Merges are ``max`` / set-union aggregates, so applying a batch twice, or
splitting the input into batches differently, leaves the same table.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroflux.functions.time import ntz_hour, utc_clock
from hydroflux.operators.readings import READING_KEY, landed_state, merge_state, merged_view
from hydroflux.sources.day_table import DayTable


class KeyedStore:
    """A table of merge states keyed by ``keys`` and partitioned by ``day``."""

    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...]):
        self.rows = DayTable(spark, os.path.join(path, "data"))
        self.keys = keys

    def state(self, days: list[date] | None = None) -> DataFrame | None:
        """The stored rows, or those of some days, whose folders alone are then read."""
        return self.rows.read(days)

    def merge(self, rows: DataFrame) -> DataFrame:
        """Merge rows of state (with ``day``) into one state row per key."""
        raise NotImplementedError

    def prepare(self, batch: DataFrame) -> DataFrame:
        """Turn landed rows into state rows with a ``day`` column, any number per key. They are read twice."""
        raise NotImplementedError

    def upsert(self, batch: DataFrame, batch_id: int) -> list[date]:
        """Merge ``batch`` into the store unless it is committed; returns the days it touches.

        The days are returned for a committed batch too: after a stop, tables derived from
        the store may still lack them.
        """
        incoming = self.prepare(batch)
        days = [r["day"] for r in incoming.select("day").distinct().collect()]
        if not self.rows.has_batch(batch_id):
            current = self.state(days)
            self.rows.replace(self.merge(incoming if current is None else current.unionByName(incoming)), days, batch_id)
        return [d for d in days if d is not None]


class ReadingStore(KeyedStore):
    """Keyed readings: the revision in force of each (site_id, param_code, ts) and, unless
    ``versions`` is false, the landing times seen for it. Partitioned by the UTC date of the reading."""

    def __init__(self, spark: SparkSession, path: str, versions: bool = True):
        super().__init__(spark, path, READING_KEY)
        self.versions = versions

    def prepare(self, batch: DataFrame) -> DataFrame:
        rows = landed_state(batch.withColumn("day", F.to_date(utc_clock(F.col("ts")))), extra_keys=("day",))
        return rows if self.versions else rows.drop("versions_seen")

    def merge(self, rows: DataFrame) -> DataFrame:
        if self.versions:
            return merge_state(rows, extra_keys=("day",))
        # Dealt out by reading first, rows are sorted once.
        return rows.repartition(*READING_KEY).groupBy(*READING_KEY, "day").agg(F.max("r").alias("r"))

    def table(self) -> DataFrame:
        """The keyed readings table (see :func:`hydroflux.operators.readings.merged_view`)."""
        return merged_view(self.state())


class RainStore(KeyedStore):
    """Observed rain per (location_id, ts_local): the value of the latest download holding
    the label (a label repeated within one download is summed first). Partitioned by the
    label's date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ("location_id", "ts_local"))

    def prepare(self, decoded: DataFrame) -> DataFrame:
        # Dealt out by hour first, no task gathers the hours of all downloads it reads. The number of parts is
        # given, since Spark would merge them again by their compressed size, a small share of what they take up.
        parts = int(decoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        values = decoded.where(F.col("precip").isNotNull() & F.col("ts_local").isNotNull()).select(
            "location_id", "ts_local", "fetch_id", "fetched_at", "precip").repartition(parts, "location_id", "ts_local")
        per_download = values.groupBy("location_id", "ts_local", "fetch_id", "fetched_at").agg(F.sum("precip").alias("precip"))
        rows = per_download.select("location_id", "ts_local", F.to_date("ts_local").alias("day"),
                                   F.struct("fetched_at", "fetch_id", "precip").alias("r"))
        return self.merge(rows).checkpoint()

    def merge(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("location_id", "ts_local", "day").agg(F.max("r").alias("r"))

    def chosen(self, days: list[date] | None = None) -> DataFrame | None:
        state = self.state(days)
        return None if state is None else state.select("location_id", "ts_local", F.col("r.precip").alias("precip"))


class ForecastStore(KeyedStore):
    """Forecast rain per (network_id, ts hour): the total of the latest issue with an entry
    starting in the hour. Partitioned by the hour's date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ("network_id", "ts"))

    def prepare(self, entries: DataFrame) -> DataFrame:
        per_issue = entries.where(F.col("valid_start").isNotNull()).groupBy("network_id", ntz_hour(F.col("valid_start")).alias("ts"), "fetch_id",
                                    "issued_at").agg(F.sum(F.coalesce(F.col("precip_mm"), F.lit(0.0))).alias("mm"))
        rows = per_issue.select("network_id", "ts", F.to_date("ts").alias("day"),
                                F.struct("issued_at", "fetch_id", "mm").alias("r"))
        return self.merge(rows).checkpoint()

    def merge(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("network_id", "ts", "day").agg(F.max("r").alias("r"))

    def table(self, days: list[date] | None = None) -> DataFrame | None:
        state = self.state(days)
        return None if state is None else state.select(
            "network_id", "ts", F.col("r.mm").alias("precip_expected_mm"), F.col("r.fetch_id").alias("fetch_id"))
