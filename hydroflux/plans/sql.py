"""River functions and tables for plain SQL in a session.

After ``register(spark, root)``, SQL queries can use these scalar functions:

- ``rated_flow(stage, breakpoint, low_a, low_b, high_a, high_b)``: flow under a two-branch rating
- ``seasonal_cycle(ts)``: the annual sine of a day
- ``lake_headroom(level, crest)``: distance below the spillway crest, floored at 0
- ``wall_clock_to_utc(label, zone)`` and ``local_label(ts, zone)``

these views over the landed tables of ``root``: ``valid_readings`` (network_id, site_id, series, ts,
value), ``ratings_in_force`` and ``feature_rows``; and this table function:

- ``filled_features(network)``: a network's feature rows with their gaps filled

All are written in SQL, so Spark plans them into the query that uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydroflux.operators.readings import label_measures
from hydroflux.operators.training import gap_fill
from hydroflux.plans.inputs import Inputs

FUNCTIONS = {
    "rated_flow(stage DOUBLE, breakpoint DOUBLE, low_a DOUBLE, low_b DOUBLE, high_a DOUBLE, high_b DOUBLE) RETURNS DOUBLE": """
        CASE WHEN stage IS NULL OR stage <= 0 THEN 0
             WHEN stage <= breakpoint THEN low_a * power(stage, low_b)
             WHEN high_a * power(breakpoint, high_b) = 0 THEN high_a * power(stage, high_b)
             ELSE high_a * power(stage, high_b) * (low_a * power(breakpoint, low_b)) / (high_a * power(breakpoint, high_b)) END""",
    "seasonal_cycle(ts TIMESTAMP_NTZ) RETURNS DOUBLE": "sin(2 * pi() * dayofyear(ts) / 365)",
    "lake_headroom(level DOUBLE, crest DOUBLE) RETURNS DOUBLE": "CASE WHEN level IS NOT NULL THEN greatest(crest - level, 0) END",
    "wall_clock_to_utc(label TIMESTAMP_NTZ, zone STRING) RETURNS TIMESTAMP_NTZ": "convert_timezone(zone, 'UTC', label)",
    "local_label(ts TIMESTAMP_NTZ, zone STRING) RETURNS STRING": "date_format(convert_timezone('UTC', zone, ts), 'yyyy-MM-dd hh:mm a')",
}


def register(spark: SparkSession, root: str) -> None:
    """Define the functions and views for this session, in place of earlier ones."""
    i = Inputs(spark, root)
    label_measures(i.readings, i.sites, *i.span).createOrReplaceTempView("valid_readings")
    i.params.createOrReplaceTempView("ratings_in_force")
    features = i.features()
    features.createOrReplaceTempView("feature_rows")
    gap_fill(features).createOrReplaceTempView("filled_feature_rows")
    for signature, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in features.schema)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION filled_features(network BIGINT) RETURNS TABLE ({columns}) "
              "RETURN SELECT * FROM filled_feature_rows WHERE network_id = network")


def daily_flow_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Each rated site's highest stage per day and the flow that its rating gives for it.

    Columns: network_id, site_id, day, stage, flow.
    """
    register(spark, root)
    return spark.sql("""
        SELECT r.network_id, site_id, day, stage, rated_flow(stage, breakpoint, low_a, low_b, high_a, high_b) AS flow
        FROM (SELECT network_id, site_id, CAST(ts AS DATE) AS day, max(value) AS stage
              FROM valid_readings WHERE series = 'rated_height' GROUP BY ALL) r
        JOIN ratings_in_force p USING (site_id)""")
