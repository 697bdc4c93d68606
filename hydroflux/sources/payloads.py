"""Decoders for raw downloads kept as JSON text.

Each decoder parses with a declared schema (``from_json``, permissive): an error body,
truncated text or a body without the expected members parses to nulls and yields no
rows, so one bad download never fails a job. All work is row-local; nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydroflux.config import DEFAULT_BREAKPOINT, DEFAULT_HIGH, DEFAULT_LOW
from hydroflux.functions.numeric import text_to_double
from hydroflux.functions.time import parse_instant, parse_wall_clock, utc_clock

GAUGE_BODY = T.StructType([
    T.StructField("value", T.StructType([
        T.StructField("timeSeries", T.ArrayType(T.StructType([
            T.StructField("variable", T.StructType([
                T.StructField("variableCode", T.ArrayType(T.StructType([
                    T.StructField("value", T.StringType())]))),
            ])),
            T.StructField("values", T.ArrayType(T.StructType([
                T.StructField("value", T.ArrayType(T.StructType([
                    T.StructField("dateTime", T.StringType()),
                    T.StructField("value", T.StringType()),
                ]))),
            ]))),
        ]))),
    ])),
])

RAIN_BODY = T.StructType([
    T.StructField("hourly", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("precipitation", T.ArrayType(T.DoubleType())),
    ])),
])

FORECAST_BODY = T.StructType([
    T.StructField("properties", T.StructType([
        T.StructField("quantitativePrecipitation", T.StructType([
            T.StructField("values", T.ArrayType(T.StructType([
                T.StructField("validTime", T.StringType()),
                T.StructField("value", T.DoubleType()),
            ]))),
        ])),
    ])),
])

BRANCH = T.StructType([T.StructField("A", T.DoubleType()), T.StructField("B", T.DoubleType())])
RATING_BODY = T.StructType([
    T.StructField("piecewise_breakpoint", T.DoubleType()),
    T.StructField("low_flow", BRANCH),
    T.StructField("high_flow", BRANCH),
])

JSON_OPTIONS = {"mode": "PERMISSIVE"}


def parse_json(text, schema: T.StructType):
    """``from_json`` with the decoders' options; bad text gives null members."""
    return F.from_json(text, schema, JSON_OPTIONS)


def _code_of(element):
    """Parameter code of one series element: its first variable code."""
    return F.get(element["variable"]["variableCode"], 0)["value"]


def decode_gauge_payloads(payloads: DataFrame, with_fetched_at: bool = False) -> DataFrame:
    """Instantaneous-value downloads to one row per series entry.

    Per series element the code is ``variable.variableCode[0].value`` and the entries are
    ``values[0].value``; an element without a code gives nothing, and when a code repeats
    within one body only its last element counts. ``ts`` is the entry time as an instant;
    ``value`` is the number in the text, null if the text is not a number.
    Columns: fetch_id, site_id, param_code, pos, ts, value (and fetched_at if asked).
    """
    extra = ["fetched_at"] if with_fetched_at else []
    series = parse_json(F.col("body"), GAUGE_BODY)["value"]["timeSeries"]
    good = payloads.where((F.col("http_status") == 200) & F.col("body").isNotNull()).select(
        "fetch_id", "site_id", *extra, series.alias("series"))
    # Keep an element only if no later element of the same body carries its code.
    last_of_code = F.filter(
        F.col("series"),
        lambda el, i: _code_of(el).isNotNull() & ~F.exists(
            F.slice(F.col("series"), i + 2, F.size("series")),
            lambda other: _code_of(other).eqNullSafe(_code_of(el))),
    )
    elements = good.select("fetch_id", "site_id", *extra, F.explode(last_of_code).alias("el"))
    entries = elements.select(
        "fetch_id", "site_id", *extra, _code_of(F.col("el")).alias("param_code"),
        F.posexplode(F.get(F.col("el")["values"], 0)["value"]).alias("pos", "entry"))
    return entries.select(
        "fetch_id", "site_id", "param_code", F.col("pos").cast("int").alias("pos"),
        parse_instant(F.col("entry.dateTime")).alias("ts"),
        text_to_double(F.col("entry.value")).alias("value"),
        *extra,
    )


def decode_hourly_rain(payloads: DataFrame) -> DataFrame:
    """Hourly rain downloads to one row per position of ``hourly.time``.

    ``ts_local`` is the label on the local wall clock (no zone applied); ``precip`` is the
    entry at the same position of ``hourly.precipitation`` (null if absent). A label that
    repeats in one body, as at a daylight-saving change, gives one row per occurrence.
    Columns: fetch_id, location_id, fetched_at, pos, ts_local, precip.
    """
    hourly = parse_json(F.col("body"), RAIN_BODY)["hourly"]
    good = payloads.select("fetch_id", "location_id", "fetched_at", hourly.alias("h")).where(
        F.col("h.time").isNotNull() & F.col("h.precipitation").isNotNull())
    rows = good.select("fetch_id", "location_id", "fetched_at", F.col("h.precipitation").alias("p"),
                       F.posexplode("h.time").alias("pos", "label"))
    return rows.select(
        "fetch_id", "location_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
        parse_wall_clock(F.col("label")).alias("ts_local"),
        F.get(F.col("p"), F.col("pos")).alias("precip"),
    )


def iso_duration_hours(text):
    """Whole hours of an ISO-8601 duration such as ``PT6H`` or ``P1DT12H``; null beyond an int."""
    days = F.regexp_extract(text, r"P(\d+)D", 1)
    hours = F.regexp_extract(text, r"T(\d+)H", 1)
    return F.try_add(F.try_multiply(_whole(days), F.lit(24)), _whole(hours)).try_cast("int")


def _whole(digits):
    """Digit text to a whole number, 0 when empty and null when too long."""
    return F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("bigint"))


def decode_rain_forecast(payloads: DataFrame) -> DataFrame:
    """Rain forecasts to one row per forecast interval.

    ``valid_start`` is the interval start as a UTC clock reading, ``duration_hours`` the
    interval length, ``precip_mm`` the expected total (null stays null).
    Columns: fetch_id, network_id, issued_at, pos, valid_start, duration_hours, precip_mm.
    """
    values = parse_json(F.col("body"), FORECAST_BODY)["properties"]["quantitativePrecipitation"]["values"]
    good = payloads.select("fetch_id", "network_id", "issued_at", values.alias("v")).where(F.col("v").isNotNull())
    rows = good.select("fetch_id", "network_id", "issued_at", F.posexplode("v").alias("pos", "e"))
    valid = F.col("e.validTime")
    return rows.select(
        "fetch_id", "network_id", "issued_at", F.col("pos").cast("int").alias("pos"),
        utc_clock(parse_instant(F.split_part(valid, F.lit("/"), F.lit(1)))).alias("valid_start"),
        iso_duration_hours(F.split_part(valid, F.lit("/"), F.lit(2))).alias("duration_hours"),
        F.col("e.value").alias("precip_mm"),
    )


def decode_rating_params(files: DataFrame) -> DataFrame:
    """Rating parameter files to (site_id, breakpoint, low_a, low_b, high_a, high_b, complete).

    ``complete`` is true when all four branch coefficients are numbers; ``breakpoint``
    falls back to the default when the file lacks it. Extra members are ignored.
    """
    doc = parse_json(F.col("body"), RATING_BODY)
    parsed = files.select("site_id", doc.alias("d"))
    coeffs = [F.col("d.low_flow.A"), F.col("d.low_flow.B"), F.col("d.high_flow.A"), F.col("d.high_flow.B")]
    complete = coeffs[0].isNotNull()
    for c in coeffs[1:]:
        complete = complete & c.isNotNull()
    return parsed.select(
        "site_id",
        F.coalesce(F.col("d.piecewise_breakpoint"), F.lit(DEFAULT_BREAKPOINT)).alias("breakpoint"),
        coeffs[0].alias("low_a"), coeffs[1].alias("low_b"),
        coeffs[2].alias("high_a"), coeffs[3].alias("high_b"),
        complete.alias("complete"),
    )


DEFAULT_CURVE = {
    "breakpoint": DEFAULT_BREAKPOINT,
    "low_a": DEFAULT_LOW[0], "low_b": DEFAULT_LOW[1],
    "high_a": DEFAULT_HIGH[0], "high_b": DEFAULT_HIGH[1],
}
