"""Gauge series on time grids: bucket means, the dense hourly grid and wide tables.

Everything is aggregated before anything is joined or windowed: the hourly table of a
network holds at most 24 rows a day however many readings land, so the dense grid and
the per-network windows downstream run over small data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroflux.config import SERIES
from hydroflux.functions.time import bucket_start, hour_start, utc_clock


def resample_series(labelled: DataFrame, minutes: int = 1440) -> DataFrame:
    """Per site, series and UTC-midnight-aligned bucket of ``minutes``: mean, count, min, max.

    ``labelled`` is :func:`hydroflux.operators.readings.labelled_readings` output. Only
    buckets holding readings appear. Partial aggregation runs before the shuffle.
    """
    return labelled.groupBy(
        "network_id", "site_id", "series", bucket_start(F.col("instant"), minutes).alias("ts")
    ).agg(
        F.avg("value").alias("mean"),
        F.count(F.lit(1)).alias("readings"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def hourly_series_mean(labelled: DataFrame) -> DataFrame:
    """Per site, series and UTC hour holding readings: mean and count of the readings."""
    return labelled.groupBy(
        "network_id", "site_id", "series", hour_start(F.col("instant")).alias("ts")
    ).agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("readings"))


def hourly_wide(labelled: DataFrame, series: tuple[str, ...] = SERIES) -> DataFrame:
    """Observed hours per network with one mean column per series (null if none that hour).

    A network has at most one site per role, so a series is one site's readings and
    its mean equals the per-series hourly mean. One aggregate with conditional means
    replaces a per-series aggregate followed by a pivot.
    """
    return labelled.groupBy("network_id", hour_start(F.col("instant")).alias("ts")).agg(
        *[F.avg(F.when(F.col("series") == s, F.col("value"))).alias(s) for s in series]
    )


def densify(rows: DataFrame, keys: list[str], ts: str, values: list[str], fill: float | None = None,
            flag: str | None = None) -> DataFrame:
    """Every hour from each key's first to last ``ts``, observed or not, in one pass.

    Each observed hour is followed by the empty hours up to the next observed one
    (``lead`` over the key's hours, then ``posexplode`` of the hour sequence), so the
    input is read once: no bounds aggregate joined back to it. ``values`` keep their
    value on observed hours and take ``fill`` on generated ones; ``flag`` names an
    optional boolean column marking observed hours.
    """
    step = F.expr("INTERVAL 1 HOUR")
    w = Window.partitionBy(*keys).orderBy(ts)
    nxt = F.lead(F.col(ts)).over(w)
    spans = rows.select(*keys, ts, *values, F.coalesce(nxt - step, F.col(ts)).alias("_until"))
    hours = spans.select(*keys, *values, F.posexplode(F.sequence(F.col(ts), F.col("_until"), step)).alias("_pos", ts))
    observed = F.col("_pos") == 0
    cols = [F.when(observed, F.col(c)).otherwise(F.lit(fill)).alias(c) for c in values]
    if flag:
        cols.append(observed.alias(flag))
    return hours.select(*keys, ts, *cols)


def dense_hourly_grid(labelled: DataFrame) -> DataFrame:
    """Every UTC hour of each network's observed range, with ``observed`` marking hours
    that hold at least one reading. Row offsets over this grid are hours."""
    observed = labelled.select("network_id", hour_start(F.col("instant")).alias("ts")).distinct()
    return densify(observed, ["network_id"], "ts", [], flag="observed")


def hourly_gauge_table(labelled: DataFrame, series: tuple[str, ...] = SERIES) -> DataFrame:
    """One row per hour of the dense grid with the hourly mean of every series."""
    return densify(hourly_wide(labelled, series), ["network_id"], "ts", list(series))


def collect_gauges(labelled: DataFrame, days: int = 5, as_of: datetime | None = None,
                   series: tuple[str, ...] = SERIES) -> DataFrame:
    """Wide table at exact reading instants over the trailing ``days`` of each network.

    The window ends at the network's latest reading, or at ``as_of`` for every network.
    Instants are not rounded, so series at different cadences interleave.
    """
    rows = labelled.withColumn("ts", utc_clock(F.col("instant")))
    if as_of is None:
        latest = rows.groupBy("network_id").agg(F.max("ts").alias("latest"))
    else:
        latest = rows.select("network_id").distinct().withColumn(
            "latest", utc_clock(F.lit(as_of).cast("timestamp")))
    window = rows.join(latest, "network_id").where(
        (F.col("ts") > F.col("latest") - F.make_dt_interval(F.lit(days))) & (F.col("ts") <= F.col("latest")))
    return window.groupBy("network_id", "ts").agg(
        *[F.max(F.when(F.col("series") == s, F.col("value"))).alias(s) for s in series])


def series_outages(hourly: DataFrame, min_missing_hours: int = 1) -> DataFrame:
    """Sensor outages per site and series: runs of hours without a valid reading after an
    observed hour, at least ``min_missing_hours`` long.

    ``hourly`` is :func:`hourly_series_mean` output (one row per observed hour). Columns:
    network_id, site_id, series, gap_start (first missing hour), gap_end (first hour with
    data again; null for an outage that is still open at the network's last observed hour),
    missing_hours. Hours before a series' first reading are not outages.
    """
    step = F.expr("INTERVAL 1 HOUR")
    again = F.lead("ts").over(Window.partitionBy("site_id", "series").orderBy("ts"))
    ends = hourly.groupBy("network_id").agg((F.max("ts") + step).alias("end"))
    rows = hourly.select("network_id", "site_id", "series", "ts", again.alias("gap_end")).join(ends, "network_id")
    missing = F.timestamp_diff("HOUR", F.col("ts"), F.coalesce("gap_end", "end")) - 1
    return rows.select(
        "network_id", "site_id", "series", (F.col("ts") + step).alias("gap_start"), "gap_end", missing.alias("missing_hours")
    ).where(F.col("missing_hours") >= min_missing_hours)


def upstream_travel_time(gauges: DataFrame, max_lag: int = 24, upstream: tuple[str, ...] = ("headwater_height", "tributary_flow"),
                         downstream: tuple[str, ...] = ("midstream_flow", "rated_height", "lake_height", "outlet_flow")) -> DataFrame:
    """Correlation of each downstream series with each upstream one 0 to ``max_lag`` hours earlier.

    ``gauges`` is the dense hourly table, so rows back are hours back. ``best`` marks the smallest
    lag whose correlation is within 1e-6 of the pair's greatest. The correlation is null for fewer
    than three common hours or a constant side. Columns: network_id, upstream, downstream,
    lag_hours, hours, correlation, best.
    """
    back = Window.partitionBy("network_id").orderBy("ts").rowsBetween(-max_lag, 0)
    recent = F.reverse(F.collect_list(F.struct(*upstream)).over(back))
    lags = F.transform(F.sequence(F.lit(0), F.lit(max_lag)), lambda i: F.get("recent", i))
    pairs = gauges.select("network_id", *downstream, recent.alias("recent")).select(
        "network_id", *downstream, F.posexplode(lags).alias("lag_hours", "up"))
    pairs = pairs.select("network_id", "lag_hours", F.explode(F.array(*[
        F.struct(F.lit(u).alias("upstream"), F.lit(d).alias("downstream"), F.col("up")[u].alias("x"), F.col(d).alias("y"))
        for u in upstream for d in downstream])).alias("p")).select("network_id", "lag_hours", "p.*")
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    varied = (F.count(x) >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # ``corr`` itself fails on a constant side under ANSI rules.
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    found = pairs.groupBy("network_id", "upstream", "downstream", "lag_hours").agg(
        F.count(x).alias("hours"), F.when(varied, correlation).alias("correlation"))
    pair = Window.partitionBy("network_id", "upstream", "downstream")
    near = F.col("correlation") >= F.max("correlation").over(pair) - 1e-6
    found = found.withColumn("near", near)
    best = F.col("lag_hours") == F.min(F.when(F.col("near"), F.col("lag_hours"))).over(pair)
    return found.withColumn("best", F.coalesce(best, F.lit(False))).drop("near")
