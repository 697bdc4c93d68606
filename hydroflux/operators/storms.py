"""Storms of a network and how its gauges answer them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Gauge series whose peaks are reported after each storm.
RESPONSE_SERIES = ("midstream_flow", "rated_height", "lake_height", "outlet_flow")

#: Hours after a storm's last rain in which its peak may still arrive.
AFTER_HOURS = 72


def network_storms(rain: DataFrame, dry_hours: int = 6) -> DataFrame:
    """Storms per network: runs of wet hours with at most ``dry_hours`` dry hours between neighbours.

    ``rain`` is :func:`hydroflux.operators.rain.rain_utc_alignment` output; a network's rain is the mean
    of its locations. Columns: network_id, storm_start, storm_end (first and last wet hour), rain_mm
    and next_start (null for the last storm).
    """
    wet = rain.groupBy("network_id", "ts").agg(F.avg("precip").alias("mm")).where(F.col("mm") > 0)
    along = Window.partitionBy("network_id").orderBy("ts")
    apart = F.timestamp_diff("HOUR", F.lag("ts").over(along), F.col("ts")) > dry_hours + 1
    wet = wet.withColumn("first", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("storm", F.sum("first").over(along))
    storms = wet.groupBy("network_id", "storm").agg(
        F.min("ts").alias("storm_start"), F.max("ts").alias("storm_end"), F.sum("mm").alias("rain_mm"))
    following = F.lead("storm_start").over(Window.partitionBy("network_id").orderBy("storm_start"))
    return storms.select("network_id", "storm_start", "storm_end", "rain_mm", following.alias("next_start"))


def storm_response(rain: DataFrame, gauges: DataFrame, dry_hours: int = 6,
                   series: tuple[str, ...] = RESPONSE_SERIES) -> DataFrame:
    """How high and how soon each series peaked after each storm.

    ``gauges`` is the dense hourly gauge table; storms that start outside its hours are left out. A
    storm's hours run to ``AFTER_HOURS`` after its last rain, or to the next storm, so every gauge hour
    belongs to one storm at most and meets it by an equality join. The peak's time is the earliest
    hour within relative 1e-9 of the peak. Columns: network_id, storm_start, series, storm_end,
    rain_mm, start_value, peak_value, hours_to_peak.
    """
    step = F.expr("INTERVAL 1 HOUR")
    until = F.least(F.col("storm_end") + F.make_dt_interval(F.lit(0), F.lit(AFTER_HOURS)), F.col("next_start") - step)
    hours = network_storms(rain, dry_hours).withColumn("ts", F.explode(F.sequence("storm_start", until, step)))
    rows = hours.join(gauges.select("network_id", "ts", *series), ["network_id", "ts"])
    storm = Window.partitionBy("network_id", "storm_start")
    rows = rows.select("*", *(F.max(s).over(storm).alias(f"{s}_peak") for s in series))
    after = F.timestamp_diff("HOUR", F.col("storm_start"), F.col("ts")).cast("int")
    at_start = F.col("ts") == F.col("storm_start")

    def response(name: str):
        peak = F.col(f"{name}_peak")
        return F.struct(
            F.lit(name).alias("series"), F.max(F.when(at_start, F.col(name))).alias("start_value"), F.max(peak).alias("peak_value"),
            F.min(F.when(F.col(name) >= peak - F.abs(peak) * 1e-9, after)).alias("hours_to_peak"))

    found = rows.groupBy("network_id", "storm_start").agg(
        F.first("storm_end").alias("storm_end"), F.first("rain_mm").alias("rain_mm"), F.max(at_start).alias("in_grid"),
        F.array(*(response(s) for s in series)).alias("responses"))
    found = found.where("in_grid").select("network_id", "storm_start", "storm_end", "rain_mm", F.explode("responses").alias("r"))
    return found.select("network_id", "storm_start", "r.series", "storm_end", "rain_mm", "r.start_value", "r.peak_value", "r.hours_to_peak")
