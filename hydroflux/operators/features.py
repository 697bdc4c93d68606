"""The hourly feature table per network.

Readings are aggregated to hours first; the dense hourly grid, rain and forecast joins
and every row-offset feature then run on at most 24 rows per network and day. All
row-offset features share one window specification (network, ordered by hour), so
Spark evaluates them in one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hydroflux.config import DEFAULT_CREST_FT, LAG_ROWS, RAIN_COLUMNS, RAIN_SLOTS, SATURATION_ROWS, SERIES
from hydroflux.functions.rating import rated_flow
from hydroflux.functions.time import annual_sine, day_of_year
from hydroflux.operators.long_series import grid_place, over_rows
from hydroflux.operators.rain import rain_by_slot
from hydroflux.operators.timeseries import densify, hourly_wide

LAGGED = ("headwater_height", "tributary_flow")
OBSERVED_RAIN = tuple(f"precip_{s}" for s in RAIN_SLOTS)

FEATURE_COLUMNS = (
    "network_id", "ts", *SERIES, *RAIN_COLUMNS, "day_of_year", "seasonal_cycle",
    *[f"{c}_saturation" for c in RAIN_COLUMNS],
    *[f"{c}_{n}h_ago" for c in LAGGED for n in LAG_ROWS],
    "headwater_trend", "lake_headroom", "rated_flow_est",
)


def by_network() -> Window:
    """Row order of one network's hourly grid."""
    return Window.partitionBy("network_id").orderBy("ts")


def gauge_grid(labelled: DataFrame) -> DataFrame:
    """Dense hourly grid per network with the twelve hourly gauge means."""
    return densify(hourly_wide(labelled), ["network_id"], "ts", list(SERIES))


def network_profile(sites: DataFrame, networks: DataFrame, params: DataFrame) -> DataFrame:
    """Per network: spillway crest, which roles have a site, and the rated site's rating.

    One row per network; small by construction (a handful of sites per network).
    """
    roles = sites.where(F.col("role") != "other").groupBy("network_id").agg(
        F.max(F.col("role") == "lake").alias("has_lake"),
        F.max(F.col("role") == "rated").alias("has_rated"),
    )
    rating = params.groupBy("network_id").agg(
        *[F.first(c).alias(c) for c in ("breakpoint", "low_a", "low_b", "high_a", "high_b")])
    crest = networks.select("network_id", F.coalesce("crest_ft", F.lit(DEFAULT_CREST_FT)).alias("crest"))
    return crest.join(roles, "network_id", "full").join(rating, "network_id", "left")


def lake_headroom(level: Column) -> Column:
    """Crest minus lake level, floored at 0; null level at a lake gives null; no lake gives 0."""
    return (
        F.when(~F.coalesce(F.col("has_lake"), F.lit(False)), F.lit(0.0))
        .when(level.isNotNull(), F.greatest(F.coalesce(F.col("crest"), F.lit(DEFAULT_CREST_FT)) - level, F.lit(0.0)))
    )


def flow_estimate(stage: Column) -> Column:
    """The network's rated-site rating applied to ``stage``; null without a rated site."""
    return F.when(
        F.col("breakpoint").isNotNull(),
        rated_flow(stage, F.col("breakpoint"), F.col("low_a"), F.col("low_b"), F.col("high_a"), F.col("high_b")),
    )


def with_rain(grid: DataFrame, forecast: DataFrame, rain_wide: DataFrame) -> DataFrame:
    """Grid hours with forecast rain and the four observed rain slots, missing rain as 0.

    Rain hours outside a network's grid are dropped by the left joins.
    """
    out = grid.join(forecast.select("network_id", "ts", "precip_expected_mm"), ["network_id", "ts"], "left")
    out = out.join(rain_wide, ["network_id", "ts"], "left")
    return out.fillna(0.0, subset=list(RAIN_COLUMNS))


def observed_rain_on_labels(hourly_rain_rows: DataFrame) -> DataFrame:
    """Wide observed rain with each wall-clock label taken as the UTC hour of that name."""
    return rain_by_slot(hourly_rain_rows, "ts_local").withColumnRenamed("ts_local", "ts")


def observed_rain_on_utc(aligned_rows: DataFrame) -> DataFrame:
    """Wide observed rain on true UTC hours (:func:`rain_utc_alignment` rows)."""
    return rain_by_slot(aligned_rows, "ts")


def feature_grid(gauges: DataFrame, forecast: DataFrame, rain_wide: DataFrame, profile: DataFrame) -> DataFrame:
    """All feature columns on every grid hour, before any row is dropped."""
    base = with_rain(gauges, forecast, rain_wide).join(profile, "network_id", "left")
    doy = day_of_year(F.col("ts"))

    def row_features(w: WindowSpec) -> list[Column]:
        saturation = w.rowsBetween(-(SATURATION_ROWS - 1), Window.currentRow)
        return [
            *[F.sum(c).over(saturation).alias(f"{c}_saturation") for c in RAIN_COLUMNS],
            *[F.lag(c, n).over(w).alias(f"{c}_{n}h_ago") for c in LAGGED for n in LAG_ROWS],
            F.coalesce(F.col("headwater_height") - F.lag("headwater_height", 1).over(w), F.lit(0.0)).alias(
                "headwater_trend"),
        ]

    out = over_rows(base, row_features, before=SATURATION_ROWS - 1, place=grid_place()).select(
        "*", doy.alias("day_of_year"), annual_sine(doy).alias("seasonal_cycle"),
        lake_headroom(F.col("lake_height")).alias("lake_headroom"),
        flow_estimate(F.col("rated_height")).alias("rated_flow_est"),
    )
    return out.select(*FEATURE_COLUMNS)


def drop_unobserved(features: DataFrame) -> DataFrame:
    """Drop hours where both anchor stages (rated and outlet) are missing."""
    return features.dropna(how="all", subset=["rated_height", "outlet_height"])


def build_features(gauges: DataFrame, forecast: DataFrame, rain_wide: DataFrame, profile: DataFrame) -> DataFrame:
    """Hourly feature table: :func:`feature_grid`, then hours with no anchor stage dropped."""
    return drop_unobserved(feature_grid(gauges, forecast, rain_wide, profile))


def rain_saturation(features_before_drop: DataFrame) -> DataFrame:
    """72-row rolling rain sums (see :func:`feature_grid`)."""
    return features_before_drop.select("network_id", "ts", *[f"{c}_saturation" for c in RAIN_COLUMNS])


def upstream_lags(gauges: DataFrame) -> DataFrame:
    """Headwater stage and tributary flow 3 and 6 grid rows earlier."""
    w = by_network()
    return gauges.select("network_id", "ts", *[
        F.lag(c, n).over(w).alias(f"{c}_{n}h_ago") for c in LAGGED for n in LAG_ROWS])


def headwater_trend(gauges: DataFrame) -> DataFrame:
    """Hour-to-hour change of headwater stage, 0 where either side is missing."""
    w = by_network()
    return gauges.select("network_id", "ts", F.coalesce(
        F.col("headwater_height") - F.lag("headwater_height", 1).over(w), F.lit(0.0)).alias("headwater_trend"))


def lake_headroom_table(gauges: DataFrame, profile: DataFrame) -> DataFrame:
    """Lake distance below the spillway crest per grid hour."""
    return gauges.join(profile, "network_id", "left").select(
        "network_id", "ts", lake_headroom(F.col("lake_height")).alias("lake_headroom"))


def stage_rain_flow(gauges: DataFrame, rain_wide: DataFrame, profile: DataFrame) -> DataFrame:
    """Rated stage, its 3- and 6-row lags, 72-row total observed rain and estimated flow
    on every grid hour; nothing dropped."""
    base = gauges.select("network_id", "ts", F.col("rated_height").alias("stage")).join(
        rain_wide, ["network_id", "ts"], "left").join(profile, "network_id", "left")
    rain = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in OBSERVED_RAIN[1:]), F.coalesce(F.col(OBSERVED_RAIN[0]), F.lit(0.0)))
    w = by_network()
    return base.select(
        "network_id", "ts", "stage",
        F.lag("stage", 3).over(w).alias("stage_3h_ago"),
        F.lag("stage", 6).over(w).alias("stage_6h_ago"),
        F.sum(rain).over(w.rowsBetween(-(SATURATION_ROWS - 1), Window.currentRow)).alias("rain_72h"),
        flow_estimate(F.col("stage")).alias("flow_est"),
    )
