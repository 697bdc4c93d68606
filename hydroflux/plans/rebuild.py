"""Replace one time range of a stored feature table after late or revised data."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroflux.config import SATURATION_ROWS, SERIES
from hydroflux.functions.time import hour_start, utc_clock
from hydroflux.operators import features as feat
from hydroflux.operators import rain as rn
from hydroflux.operators.readings import labelled_readings
from hydroflux.plans.inputs import Inputs
from hydroflux.sources import payloads as pl
from hydroflux.sources.day_table import DayTable

RANGE_HOURS = 168
UTC = timezone.utc
LOOK_BACK = F.expr(f"INTERVAL {SATURATION_ROWS - 1} HOURS")


def _as_ntz(t: datetime):
    return utc_clock(F.lit(t).cast("timestamp"))


def windowed_features(inputs: Inputs, ranges: DataFrame, since: datetime) -> DataFrame:
    """Feature rows of ``ranges`` (network_id, start, end) computed from data at or after
    ``since`` only, which must lie at or before every range's start minus 71 hours and at
    or after each network's first grid hour.

    Readings are scanned from ``since`` (the filter reaches the parquet scan); rain and
    forecast entries are kept by the hour they are for, whenever they were fetched. The grid runs from start - 71 h
    to the last observed hour before ``end``.
    """
    i = inputs
    since_ntz = _as_ntz(since)
    readings = i.readings.where(F.col("ts") >= F.lit(since))
    labelled = labelled_readings(readings, i.sites, *i.span)
    last = labelled.groupBy("network_id").agg(F.max(hour_start(F.col("instant"))).alias("last"))
    span = ranges.join(last, "network_id").select(
        "network_id", "start", "end", (F.col("start") - LOOK_BACK).alias("lo"),
        F.least(F.col("last"), F.col("end") - F.expr("INTERVAL 1 HOUR")).alias("hi"),
    ).where(F.col("lo") <= F.col("hi")).checkpoint()
    window = span.select("network_id", "lo", "hi")
    in_window = (F.col("ts") >= F.col("lo")) & (F.col("ts") <= F.col("hi"))

    wide = feat.hourly_wide(labelled).join(F.broadcast(window), "network_id").where(in_window).drop("lo", "hi")
    grid = window.select("network_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    gauges = grid.join(wide, ["network_id", "ts"], "left").select("network_id", "ts", *SERIES)

    decoded = pl.decode_hourly_rain(i.rain_payloads).where(F.col("ts_local") >= since_ntz)
    rain = rn.hourly_rain(decoded, i.rain_sites).select("network_id", "slot", F.col("ts_local").alias("ts"), "precip")
    rain_wide = rn.rain_by_slot(rain.join(F.broadcast(window), "network_id").where(in_window), "ts")

    entries = pl.decode_rain_forecast(i.forecast_payloads).where(F.col("valid_start") >= since_ntz)
    forecast = rn.hourly_forecast_rain(entries).join(F.broadcast(window), "network_id").where(in_window).drop("lo", "hi")

    rows = feat.build_features(gauges, forecast, rain_wide, i.profile)
    in_range = (F.col("ts") >= F.col("start")) & (F.col("ts") < F.col("end"))
    return rows.join(F.broadcast(span.select("network_id", "start", "end")), "network_id").where(in_range).drop(
        "start", "end")


def default_range(inputs: Inputs, hours: int = RANGE_HOURS) -> DataFrame:
    """Per network, the last ``hours`` hours of its dense grid as [start, end)."""
    bounds = inputs.gauges.groupBy("network_id").agg(F.max("ts").alias("last"))
    return bounds.select(
        "network_id",
        (F.col("last") - F.make_dt_interval(F.lit(0), F.lit(hours - 1))).alias("start"),
        (F.col("last") + F.expr("INTERVAL 1 HOUR")).alias("end"),
    )


def recent_default_range(inputs: Inputs, old: DataFrame, hours: int = RANGE_HOURS):
    """The default range from recent data only, and the time to read data from.

    Each network's last grid hour is at or after its latest stored row (that row has an
    anchor stage, so it is an observed hour), so readings from the earliest latest-stored
    hour on give it exactly. Returns (ranges, since); ``since`` is None when some network's
    stored rows do not reach back to its range start minus 71 hours, and the caller then
    computes from all data.
    """
    spark = inputs.spark
    stored = old.groupBy("network_id").agg(F.min("ts").alias("first"), F.max("ts").alias("latest")).checkpoint()
    floor = stored.agg(F.min("latest")).first()[0]
    if floor is None:
        return default_range(inputs), None
    recent = labelled_readings(inputs.readings.where(F.col("ts") >= F.lit(floor.replace(tzinfo=UTC))), inputs.sites, *inputs.span)
    last = recent.groupBy("network_id").agg(F.max(hour_start(F.col("instant"))).alias("last"))
    ranges = stored.join(last, "network_id").select(
        "network_id", "first",
        (F.col("last") - F.make_dt_interval(F.lit(0), F.lit(hours - 1))).alias("start"),
        (F.col("last") + F.expr("INTERVAL 1 HOUR")).alias("end"),
    ).checkpoint()
    check = ranges.agg(
        F.count_if(F.col("first") > F.col("start") - LOOK_BACK).alias("short"),
        F.min(F.col("start") - LOOK_BACK).alias("since"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    ranges = ranges.drop("first")
    if check["short"] or check["n"] != stored.count() or check["since"] is None:
        return ranges, None
    return ranges, check["since"].replace(tzinfo=UTC)


def new_networks(inputs: Inputs, old: DataFrame) -> bool:
    """Whether some network has readings but no stored feature row yet."""
    seen = inputs.readings.select("site_id").distinct().join(inputs.sites, "site_id").select("network_id").distinct()
    return not seen.join(old, "network_id", "left_anti").isEmpty()


def rebuild_range(inputs: Inputs, table: DayTable, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Recompute the feature rows with start <= ts < end (so lags, trend and 72-row sums
    see the hours before ``start``) and write them into the stored feature ``table``, replacing
    only the days the range touches and, inside those days, only the rows in the range.
    Returns the recomputed rows.

    If the stored rows reach back to start - 71 hours for every network, only data from that
    point on is read; otherwise the rows come from a full build. An empty store is first filled
    by a full build.
    """
    old = table.read()
    if old is None:
        table.replace(inputs.features().withColumn("day", F.to_date("ts")))
        old = table.read()
    since = None
    covers_all = not new_networks(inputs, old)
    if start is None or end is None:
        ranges = None
        if covers_all:
            ranges, since = recent_default_range(inputs, old)
        if ranges is None:
            ranges = default_range(inputs)
    else:
        networks = inputs.sites.select("network_id").distinct()
        ranges = networks.select("network_id", _as_ntz(start).alias("start"), _as_ntz(end).alias("end"))
        cutoff = start - timedelta(hours=SATURATION_ROWS - 1)
        late = old.groupBy("network_id").agg(F.min("ts").alias("first")).where(F.col("first") > _as_ntz(cutoff))
        if covers_all and late.isEmpty():
            since = cutoff
    ranges = ranges.checkpoint()

    in_range = (F.col("ts") >= F.col("start")) & (F.col("ts") < F.col("end"))
    if since is not None:
        fresh = windowed_features(inputs, ranges, since)
    else:
        fresh = inputs.features().join(ranges, "network_id").where(in_range).drop("start", "end")
    fresh = fresh.withColumn("day", F.to_date("ts")).checkpoint()

    days = ranges.select(F.explode(F.sequence(F.to_date("start"), F.to_date("end"))).alias("day")).distinct()
    days = [r["day"] for r in days.collect()]
    kept = table.read(days).join(ranges, "network_id", "left").where(F.col("start").isNull() | ~in_range).drop("start", "end")
    table.replace(kept.unionByName(fresh), days)
    return fresh.drop("day")
