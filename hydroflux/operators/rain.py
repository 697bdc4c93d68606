"""Observed and forecast rain on hourly grids.

Rain downloads overlap: each hour of a location appears in up to six daily downloads,
and forecasts are reissued every few hours. Every "latest download wins" rule here is
a ``max_by`` aggregate keyed by location (or network) and hour, which Spark combines
map-side, instead of a ranking window that would sort every row.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroflux.config import RAIN_SLOTS
from hydroflux.functions.time import ntz_hour, parse_wall_clock, utc_clock, wall_clock_to_utc
from hydroflux.sources.payloads import FORECAST_BODY, RAIN_BODY, decode_rain_forecast, parse_json


def latest_download():
    """Ordering of downloads: later fetch time first, then the larger fetch id."""
    return F.struct(F.col("fetched_at"), F.col("fetch_id"))


def rain_by_download(decoded: DataFrame, rain_sites: DataFrame, label: str = "ts_local") -> DataFrame:
    """Rain per location, hour label and download, summing a label repeated in one body.

    Only rows with a value at catalogued locations count. Columns: network_id,
    location_id, slot, <label>, fetch_id, fetched_at, precip.
    """
    rows = decoded.where(F.col("precip").isNotNull()).join(
        rain_sites.select("location_id", "network_id", "slot"), "location_id")
    return rows.groupBy("network_id", "location_id", "slot", label, "fetch_id", "fetched_at").agg(
        F.sum("precip").alias("precip"))


def rain_label_stats(decoded: DataFrame, rain_sites: DataFrame) -> DataFrame:
    """Per location and wall-clock label: how many downloads hold a value, how many
    distinct values they give, the smallest and largest, and the value of the latest
    download (``chosen``)."""
    per_download = rain_by_download(decoded, rain_sites)
    return per_download.groupBy("network_id", "location_id", "slot", "ts_local").agg(
        F.count(F.lit(1)).alias("downloads"),
        F.size(F.collect_set("precip")).cast("bigint").alias("distinct_values"),
        F.min("precip").alias("low"),
        F.max("precip").alias("high"),
        F.max_by("precip", latest_download()).alias("chosen"),
    )


def rain_download_revisions(decoded: DataFrame, rain_sites: DataFrame) -> DataFrame:
    """How observed rain changes between overlapping downloads of one location and label."""
    return rain_label_stats(decoded, rain_sites).select(
        "location_id", "ts_local", "downloads", "distinct_values", "low", "high", "chosen")


def fill_hours(rows: DataFrame, keys: list[str], ts: str, value: str, fill: float = 0.0) -> DataFrame:
    """Every hour from the first to the last ``ts`` of each key, ``value`` = ``fill`` where absent."""
    from hydroflux.operators.timeseries import densify

    return densify(rows, keys, ts, [value], fill=fill)


def hourly_rain(decoded: DataFrame, rain_sites: DataFrame) -> DataFrame:
    """Observed rain per location and wall-clock hour label from the latest download
    holding that label; labels between a location's first and last without a value
    (such as the hour skipped in spring) are 0.
    Columns: network_id, location_id, slot, ts_local, precip."""
    per_download = rain_by_download(decoded.where(F.col("ts_local").isNotNull()), rain_sites)
    chosen = per_download.groupBy("network_id", "location_id", "slot", "ts_local").agg(
        F.max_by("precip", latest_download()).alias("precip"))
    return fill_hours(chosen, ["network_id", "location_id", "slot"], "ts_local", "precip").select(
        "network_id", "location_id", "slot", "ts_local", "precip")


def decode_rain_utc(payloads: DataFrame, networks: DataFrame, rain_sites: DataFrame) -> DataFrame:
    """Hourly rain downloads with each label read in its network's time zone.

    When a label occurs twice in one body (autumn change) the first occurrence is the
    daylight-time instant and the later one standard time. Returns the decoder's columns
    with ``ts`` (UTC clock reading) in place of ``ts_local``, catalogued locations only.
    """
    hourly = parse_json(F.col("body"), RAIN_BODY)["hourly"]
    zones = rain_sites.select("location_id", "network_id", "slot").join(
        networks.select("network_id", "time_zone"), "network_id")
    good = payloads.select("fetch_id", "location_id", "fetched_at", hourly.alias("h")).where(
        F.col("h.time").isNotNull() & F.col("h.precipitation").isNotNull())
    # Number of earlier positions of the body carrying the same label.
    earlier = F.transform(
        F.col("h.time"), lambda x, i: F.size(F.filter(F.slice(F.col("h.time"), 1, i), lambda y: y == x)))
    rows = good.select(
        "fetch_id", "location_id", "fetched_at",
        F.posexplode(F.arrays_zip(F.col("h.time").alias("label"), earlier.alias("earlier"))).alias("pos", "z"),
        F.col("h.precipitation").alias("p"),
    ).select(
        "fetch_id", "location_id", "fetched_at",
        parse_wall_clock(F.col("z.label")).alias("ts_local"),
        F.col("z.earlier").alias("earlier"),
        F.get(F.col("p"), F.col("pos")).alias("precip"),
    ).where(F.col("ts_local").isNotNull()).join(zones, "location_id")
    first = wall_clock_to_utc(F.col("ts_local"), F.col("time_zone"))
    one_hour_on = first + F.expr("INTERVAL 1 HOUR")
    # A label is ambiguous when the hour after its first reading shows the same label.
    ambiguous = F.convert_timezone(F.lit("UTC"), F.col("time_zone"), one_hour_on) == F.col("ts_local")
    ts = F.when((F.col("earlier") > 0) & ambiguous, one_hour_on).otherwise(first)
    return rows.select("network_id", "location_id", "slot", "fetch_id", "fetched_at", ts.alias("ts"), "precip")


def rain_utc_alignment(payloads: DataFrame, networks: DataFrame, rain_sites: DataFrame) -> DataFrame:
    """Observed rain per location on true UTC hours, from the latest download per hour.
    No hours are filled in. Columns: network_id, location_id, slot, ts, precip."""
    decoded = decode_rain_utc(payloads, networks, rain_sites).where(F.col("precip").isNotNull())
    per_download = decoded.groupBy("network_id", "location_id", "slot", "ts", "fetch_id", "fetched_at").agg(
        F.sum("precip").alias("precip"))
    return per_download.groupBy("network_id", "location_id", "slot", "ts").agg(
        F.max_by("precip", latest_download()).alias("precip"))


def rain_by_slot(rain: DataFrame, ts: str) -> DataFrame:
    """Per network and hour, one column per rain slot (``precip_1`` .. ``precip_4``)."""
    return rain.groupBy("network_id", ts).agg(
        *[F.max(F.when(F.col("slot") == s, F.col("precip"))).alias(f"precip_{s}") for s in RAIN_SLOTS])


def collect_regional_rain(rain: DataFrame, days: int = 5, last: date | None = None) -> DataFrame:
    """Wide wall-clock rain per network for the calendar dates from ``last - days`` to
    ``last`` inclusive; ``last`` defaults to each network's latest label date.
    ``rain`` is :func:`hourly_rain` output."""
    rows = rain.withColumn("d", F.to_date("ts_local"))
    if last is None:
        ends = rows.groupBy("network_id").agg(F.max("d").alias("last"))
        rows = rows.join(ends, "network_id")
    else:
        rows = rows.withColumn("last", F.lit(last))
    rows = rows.where((F.col("d") >= F.date_sub("last", days)) & (F.col("d") <= F.col("last")))
    return rain_by_slot(rows, "ts_local")


def hourly_forecast_rain(entries: DataFrame) -> DataFrame:
    """Expected rain per network and UTC hour from the latest issue with an entry starting
    in that hour; entries of that issue starting in the hour are summed, nulls as 0.
    Multi-hour totals stay in their first hour. Columns: network_id, ts,
    precip_expected_mm, fetch_id."""
    per_issue = entries.where(F.col("valid_start").isNotNull()).groupBy("network_id", ntz_hour(F.col("valid_start")).alias("ts"), "fetch_id", "issued_at").agg(
        F.sum(F.coalesce(F.col("precip_mm"), F.lit(0.0))).alias("mm"))
    chosen = per_issue.groupBy("network_id", "ts").agg(
        F.max_by(F.struct("mm", "fetch_id"), F.struct("issued_at", "fetch_id")).alias("c"))
    return chosen.select("network_id", "ts", F.col("c.mm").alias("precip_expected_mm"), F.col("c.fetch_id").alias("fetch_id"))


def collect_rain_forecast(payloads: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Entries of each network's latest good forecast (at or before ``as_of`` if given),
    ties in issue time to the larger fetch id. Columns: network_id, fetch_id, ts,
    precip_expected_mm."""
    entries = decode_rain_forecast(payloads)
    issues = payloads
    if as_of is not None:
        issues = issues.where(F.col("issued_at") <= F.lit(as_of))
        entries = entries.where(F.col("issued_at") <= F.lit(as_of))
    values = parse_json(F.col("body"), FORECAST_BODY)["properties"]["quantitativePrecipitation"]["values"]
    good = issues.where(values.isNotNull())
    latest = good.groupBy("network_id").agg(F.max(F.struct("issued_at", "fetch_id")).alias("m")).select(
        F.col("m.fetch_id").alias("fetch_id"))
    return entries.join(latest, "fetch_id", "left_semi").select(
        "network_id", "fetch_id", F.col("valid_start").alias("ts"), F.col("precip_mm").alias("precip_expected_mm"))


def rain_forecast_accuracy(entries: DataFrame, rain: DataFrame) -> DataFrame:
    """Forecast against later observed rain at each network's first rain location, by days ahead.

    ``entries`` are decoded forecast entries, ``rain`` is :func:`rain_utc_alignment` output. An
    entry counts if every hour it covers was observed; overlapping forecasts all count. Columns:
    network_id, location_id, lead_day, entries, expected_mm, observed_mm, mean_abs_error, hits,
    misses, false_alarms.
    """
    entry = ["fetch_id", "network_id", "issued_at", "pos", "valid_start", "duration_hours", "precip_mm"]
    good = entries.where((F.col("duration_hours") >= 1) & F.col("valid_start").isNotNull() & F.col("precip_mm").isNotNull())
    # The first whole hour at or after the start.
    first = ntz_hour(F.col("valid_start") + F.expr("INTERVAL '59:59.999999' MINUTE TO SECOND"))
    hours = good.select(*entry, F.explode(F.sequence(F.lit(0), F.col("duration_hours") - 1)).alias("h"))
    hours = hours.withColumn("ts", first + F.make_dt_interval(F.lit(0), F.col("h")))
    observed = rain.where(F.col("slot") == RAIN_SLOTS[0]).select("network_id", "location_id", "ts", "precip")
    sums = hours.join(observed, ["network_id", "ts"]).groupBy(*entry, "location_id").agg(
        F.sum("precip").alias("observed"), F.count("precip").alias("seen")).where(F.col("seen") == F.col("duration_hours"))
    # A whole-day count truncates toward zero; counted from 10,000 days earlier it rounds down.
    shifted = F.col("valid_start") - utc_clock(F.col("issued_at")) + F.expr("INTERVAL '10000' DAY")
    lead = F.extract(F.lit("DAY"), shifted) - 10_000
    rained, expected = F.col("observed") > 0, F.col("precip_mm") > 0
    return sums.groupBy("network_id", "location_id", lead.cast("int").alias("lead_day")).agg(
        F.count("*").alias("entries"), F.sum("precip_mm").alias("expected_mm"), F.sum("observed").alias("observed_mm"),
        F.avg(F.abs(F.col("precip_mm") - F.col("observed"))).alias("mean_abs_error"),
        F.count_if(rained & expected).alias("hits"), F.count_if(rained & ~expected).alias("misses"),
        F.count_if(~rained & expected).alias("false_alarms"))
