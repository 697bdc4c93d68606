"""Explicit schemas of the landed tables.

Reading with a declared schema skips inference, fixes column types across files and
lets the parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "networks": T.StructType([
        T.StructField("network_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("crest_ft", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "gauge_sites": T.StructType([
        T.StructField("site_id", T.StringType()),
        T.StructField("network_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("active_from", T.TimestampType()),
    ]),
    "rain_sites": T.StructType([
        T.StructField("location_id", T.StringType()),
        T.StructField("network_id", T.LongType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]),
    "gauge_readings": T.StructType([
        T.StructField("site_id", T.StringType()),
        T.StructField("param_code", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "gauge_payloads": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "rain_payloads": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    "forecast_payloads": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("network_id", T.LongType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    "rating_params": T.StructType([
        T.StructField("site_id", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    "official_ratings": T.StructType([
        T.StructField("site_id", T.StringType()),
        T.StructField("indep", T.DoubleType()),
        T.StructField("dep", T.DoubleType()),
        T.StructField("shift", T.DoubleType()),
    ]),
}
