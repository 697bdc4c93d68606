"""Structured Streaming jobs over folders where landed files arrive.

Each job reads its landing folder as a file stream with a declared schema, one file per
micro-batch in arrival order, and hands every micro-batch to ``foreachBatch``. The batch
is merged into a keyed store (see :mod:`hydroflux.streaming.store`) and the derived
table is recomputed for the days the batch touched. Progress is checkpointed in the
shared folder; the stores' merges are idempotent, so a batch replayed after a failure
changes nothing. No watermark is set: a reading landing months late still counts,
because state lives in the keyed store rather than in the streaming engine.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroflux.config import SATURATION_ROWS, SERIES
from hydroflux.operators import features as feat
from hydroflux.operators.rain import fill_hours, rain_by_slot
from hydroflux.operators.readings import GAUGE_CODES, catalogued, in_span, series_name
from hydroflux.functions.numeric import is_missing
from hydroflux.functions.time import hour_start, utc_clock
from hydroflux.session import reading_span
from hydroflux.sources.day_table import DayTable
from hydroflux.sources.payloads import decode_hourly_rain, decode_rain_forecast
from hydroflux.sources.tables import SCHEMAS
from hydroflux.streaming.store import ForecastStore, RainStore, ReadingStore


def landing_stream(spark: SparkSession, folder: str, table: str, files: int | None = None) -> DataFrame:
    """File stream over ``folder`` with the declared schema of ``table``.

    A batch takes ``files`` files, by default as many as ``spark.hydroflux.stream.filesPerBatch`` says
    (1 if unset).
    """
    files = files or int(spark.conf.get("spark.hydroflux.stream.filesPerBatch", "1"))
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files).parquet(folder)


def days_between(ranges: DataFrame, first: str, last: str) -> list[date]:
    """All days that the given time ranges touch."""
    days = ranges.select(F.explode(F.sequence(F.to_date(first), F.to_date(last))).alias("day"))
    return [r["day"] for r in days.distinct().collect()]


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything landed so far, then stop (``availableNow``); rerunning with the
    same checkpoint resumes after the last committed batch."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def labelled_from_state(state: DataFrame, sites: DataFrame) -> DataFrame:
    """Current valid readings (as in label_measures) from readings-store state rows."""
    rows = state.where(F.col("param_code").isin(*GAUGE_CODES) & in_span(F.col("ts"), *reading_span(state.sparkSession))).join(
        catalogued(sites), "site_id")
    return rows.where(~is_missing(F.col("r.value"))).select(
        "network_id", "site_id", series_name(F.col("role"), F.col("param_code")).alias("series"),
        F.col("ts").alias("instant"), F.col("r.value").alias("value"), "day")


class GaugeMeansJob:
    """Hourly gauge means kept current from a stream of landed readings."""

    def __init__(self, spark: SparkSession, sites: DataFrame, work: str):
        self.spark = spark
        self.sites = sites
        self.work = work
        self.store = ReadingStore(spark, os.path.join(work, "readings"), versions=False)
        self.hourly = DayTable(spark, os.path.join(work, "hourly"))
        self.latest = DayTable(spark, os.path.join(work, "latest_by_day"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        days = self.store.upsert(batch, batch_id)
        labelled = labelled_from_state(self.store.state(days), self.sites)
        hourly = labelled.groupBy("network_id", "site_id", "series", hour_start(F.col("instant")).alias("ts"), "day").agg(
            F.avg("value").alias("mean"), F.count(F.lit(1)).alias("readings"),
            F.max("instant").alias("instant"), F.max_by("value", "instant").alias("value"))
        self.hourly.replace(hourly, days)
        # A day's latest value is that of its last hour, so the readings themselves are read once.
        latest = self.hourly.read(days).groupBy("network_id", "site_id", "series", "day").agg(
            F.max_by(F.struct("instant", "value"), F.col("instant")).alias("r"))
        self.latest.replace(latest, days)

    def run(self, landing: str, files: int | None = None) -> None:
        run_to_end(landing_stream(self.spark, landing, "gauge_readings", files), self.handle,
                   os.path.join(self.work, "_checkpoint"))

    def hourly_means(self) -> DataFrame:
        return self.hourly.read().select("network_id", "site_id", "series", "ts", "mean", "readings")

    def current_conditions(self) -> DataFrame:
        """Latest valid value per series across all days."""
        latest = self.latest.read().groupBy("network_id", "site_id", "series").agg(
            F.max_by("r", F.col("r.instant")).alias("r"))
        return latest.select("network_id", "site_id", "series", utc_clock(F.col("r.instant")).alias("ts"),
                             F.col("r.value").alias("value"))


class RainTotalsJob:
    """Hourly observed rain per location kept current from a stream of rain downloads."""

    def __init__(self, spark: SparkSession, rain_sites: DataFrame, work: str):
        self.spark = spark
        self.rain_sites = rain_sites
        self.work = work
        self.store = RainStore(spark, os.path.join(work, "rain"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_hourly_rain(batch).join(self.rain_sites.select("location_id"), "location_id", "left_semi")
        self.store.upsert(decoded, batch_id)

    def run(self, landing: str, files: int | None = None) -> None:
        run_to_end(landing_stream(self.spark, landing, "rain_payloads", files), self.handle,
                   os.path.join(self.work, "_checkpoint"))

    def hourly_rain(self) -> DataFrame:
        chosen = self.store.chosen().join(self.rain_sites.select("location_id", "network_id", "slot"), "location_id")
        return fill_hours(chosen, ["network_id", "location_id", "slot"], "ts_local", "precip").select(
            "network_id", "location_id", "slot", "ts_local", "precip")


class ForecastJob:
    """Per network and hour, the rain of the latest forecast, kept current from a stream."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work
        self.store = ForecastStore(spark, os.path.join(work, "forecast"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.store.upsert(decode_rain_forecast(batch), batch_id)

    def run(self, landing: str, files: int | None = None) -> None:
        run_to_end(landing_stream(self.spark, landing, "forecast_payloads", files), self.handle,
                   os.path.join(self.work, "_checkpoint"))

    def hourly_forecast(self) -> DataFrame:
        return self.store.table()


def _envelope(stream: DataFrame, tag: str, tags: dict[str, str]) -> DataFrame:
    """One stream in a common shape: a tag and one struct column per source."""
    cols = [F.lit(tag).alias("source")]
    for name, table in tags.items():
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[table].fields)
        if name == tag:
            cols.append(F.struct(*stream.columns).alias(name))
        else:
            cols.append(F.lit(None).cast(f"struct<{fields}>").alias(name))
    return stream.select(*cols)


class FeatureRefreshJob:
    """Keeps the hourly feature table current from three streams: landed readings, rain
    downloads and rain forecasts.

    All three arrive through one query (a union of the file streams), so one checkpoint
    covers them and batches never race. A batch updates its stores, then the feature rows
    it can change are recomputed: from each touched hour to 72 hours after it (saturation
    looks back 72 rows; lags and trend less), and only those rows are replaced in the stored
    table.
    """

    SOURCES = {"g": "gauge_readings", "r": "rain_payloads", "f": "forecast_payloads"}

    def __init__(self, spark: SparkSession, sites: DataFrame, rain_sites: DataFrame, networks: DataFrame,
                 params: DataFrame, work: str):
        self.spark = spark
        self.sites = sites
        self.rain_sites = rain_sites
        self.profile = feat.network_profile(sites, networks, params)
        self.work = work
        self.readings = ReadingStore(spark, os.path.join(work, "readings"), versions=False)
        self.rain = RainStore(spark, os.path.join(work, "rain"))
        self.forecast = ForecastStore(spark, os.path.join(work, "forecast"))
        self.features = DayTable(spark, os.path.join(work, "features"))
        self.hours = DayTable(spark, os.path.join(work, "gauge_hours"))
        self.bounds = DayTable(spark, os.path.join(work, "grid_bounds"))

    def _touched(self, batch: DataFrame) -> DataFrame:
        """(network_id, ts hour) of every hour the batch brings data for."""
        g = batch.where(F.col("source") == "g").select("g.*").where(in_span(F.col("ts"), *reading_span(self.spark))).join(
            self.sites.select("site_id", "network_id"), "site_id").select(
            "network_id", hour_start(F.col("ts")).alias("ts"))
        r = decode_hourly_rain(batch.where(F.col("source") == "r").select("r.*")).join(
            self.rain_sites.select("location_id", "network_id"), "location_id").select(
            "network_id", F.col("ts_local").alias("ts"))
        f = decode_rain_forecast(batch.where(F.col("source") == "f").select("f.*")).select(
            "network_id", F.col("valid_start").alias("ts"))
        return g.unionByName(r).unionByName(f).where(F.col("ts").isNotNull())

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        self._update_hours(self.readings.upsert(batch.where(F.col("source") == "g").select("g.*"), batch_id))
        rain = decode_hourly_rain(batch.where(F.col("source") == "r").select("r.*")).join(
            self.rain_sites.select("location_id"), "location_id", "left_semi")
        self.rain.upsert(rain, batch_id)
        self.forecast.upsert(decode_rain_forecast(batch.where(F.col("source") == "f").select("f.*")), batch_id)
        self._refresh(self._ranges(self._touched(batch).distinct().checkpoint()))

    def _grid(self) -> DataFrame:
        """First and last observed hour per network."""
        return self.bounds.read().groupBy("network_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    def _ranges(self, touched: DataFrame) -> DataFrame:
        """Per network, the ranges [start, end) of hours whose features the touched hours change.

        Touched hours lie in one range if their look-backs meet, so a late reading redoes three
        days, not all hours since. If the grid's front may have moved, the 72-row sums behind
        the old and the new front change too.
        """
        old = self.features.read()
        if old is not None:
            front = old.groupBy("network_id").agg(F.min("ts").alias("ts"))
            reach = touched.groupBy("network_id").agg(F.min("ts").alias("reach"))
            moved = front.join(reach, "network_id").where(F.col("reach") <= F.col("ts")).select("network_id")
            fronts = front.unionByName(self._grid().select("network_id", F.col("first").alias("ts")))
            touched = touched.unionByName(fronts.join(moved, "network_id", "left_semi")).distinct()
        along = Window.partitionBy("network_id").orderBy("ts")
        meets = F.col("ts") - F.lag("ts").over(along) <= F.expr(f"INTERVAL {2 * SATURATION_ROWS} HOURS")
        first = F.when(F.coalesce(meets, F.lit(False)), 0).otherwise(1)
        numbered = touched.withColumn("first", first).withColumn("range", F.sum("first").over(along))
        return numbered.groupBy("network_id", "range").agg(
            F.min("ts").alias("start"), (F.max("ts") + F.expr(f"INTERVAL {SATURATION_ROWS} HOURS")).alias("end"))

    def _update_hours(self, days: list[date]) -> None:
        """Recompute the hourly gauge means of the days a readings batch touched, and from them the
        first and last observed hour per network and day."""
        hours = feat.hourly_wide(labelled_from_state(self.readings.state(days), self.sites))
        self.hours.replace(hours.withColumn("day", F.to_date("ts")), days)
        self.bounds.replace(self.hours.read(days).groupBy("network_id", "day").agg(
            F.min("ts").alias("first"), F.max("ts").alias("last")), days)

    def _window(self, touched: DataFrame) -> DataFrame:
        """Per range to recompute, the grid hours to compute it from: the network's grid bounds
        clipped to [start - 71 h, end), with ``start`` and ``end`` of the rows to replace."""
        look_back = F.col("start") - F.expr(f"INTERVAL {SATURATION_ROWS - 1} HOURS")
        return touched.join(self._grid(), "network_id").select(
            "network_id", "start", "end",
            F.greatest(F.col("first"), look_back).alias("lo"),
            F.least(F.col("last"), F.col("end") - F.expr("INTERVAL 1 HOUR")).alias("hi"),
        ).where(F.col("lo") <= F.col("hi")).checkpoint()

    def _inputs(self, window: DataFrame):
        """Hourly gauge grid, forecast and rain of the look-back windows only; the stores
        are read for the days the windows cover (partition pruning on ``day``)."""
        step = F.expr("INTERVAL 1 HOUR")
        span = window.select("network_id", "lo", "hi")
        days = days_between(span, "lo", "hi")
        in_window = (F.col("ts") >= F.col("lo")) & (F.col("ts") <= F.col("hi"))

        wide = self.hours.read(days).drop("day").join(F.broadcast(span), "network_id").where(in_window).drop("lo", "hi")
        grid = span.select("network_id", F.explode(F.sequence("lo", "hi", step)).alias("ts"))
        gauges = grid.join(wide, ["network_id", "ts"], "left").select("network_id", "ts", *SERIES)

        chosen = self.rain.chosen(days)
        if chosen is None:
            rain_wide = self.spark.createDataFrame([], "network_id bigint, ts timestamp_ntz, precip_1 double, "
                                                       "precip_2 double, precip_3 double, precip_4 double")
        else:
            rain = chosen.join(self.rain_sites.select("location_id", "network_id", "slot"), "location_id").select(
                "network_id", "slot", F.col("ts_local").alias("ts"), "precip")
            rain = rain.join(F.broadcast(span), "network_id").where(in_window)
            rain_wide = rain_by_slot(rain, "ts")
        forecast = self.forecast.table(days)
        if forecast is None:
            forecast = self.spark.createDataFrame([], "network_id bigint, ts timestamp_ntz, precip_expected_mm double")
        else:
            forecast = forecast.join(F.broadcast(span), "network_id").where(in_window).drop("lo", "hi")
        return gauges, forecast, rain_wide

    def _refresh(self, touched: DataFrame) -> None:
        window = self._window(touched)
        ranges = window.select("network_id", "start", "end")
        gauges, forecast, rain_wide = self._inputs(window)
        rows = feat.build_features(gauges, forecast, rain_wide, self.profile).withColumn("day", F.to_date("ts"))
        in_range = (F.col("ts") >= F.col("start")) & (F.col("ts") < F.col("end"))
        fresh = rows.join(F.broadcast(ranges), "network_id").where(in_range).drop("start", "end")
        days = days_between(ranges, "start", "end")
        old = self.features.read(days)
        if old is not None:
            replaced = ranges.withColumnRenamed("network_id", "network")
            kept = old.join(F.broadcast(replaced), (F.col("network_id") == F.col("network")) & in_range, "left_anti")
            fresh = kept.unionByName(fresh)
        self.features.replace(fresh, days)

    def run(self, landing: dict[str, str], files: dict[str, int] | None = None) -> None:
        taken = files or {}
        parts = [_envelope(landing_stream(self.spark, landing[k], t, taken.get(k)), k, self.SOURCES) for k, t in self.SOURCES.items()]
        stream = parts[0].unionByName(parts[1]).unionByName(parts[2])
        run_to_end(stream, self.handle, os.path.join(self.work, "_checkpoint"))

    def table(self) -> DataFrame:
        return self.features.read().drop("day").select(*feat.FEATURE_COLUMNS)
