"""Payload decoders on hand-written bodies, including broken ones.

Every body here is made up for the tests: the error pages, truncated text and odd values
imitate what real downloads can contain.
"""

from __future__ import annotations

import datetime as dt
import json

from hydroflux.operators.rain import hourly_rain, rain_utc_alignment
from hydroflux.sources.payloads import decode_gauge_payloads, decode_hourly_rain, decode_rain_forecast, decode_rating_params


def series(code, entries):
    return {"variable": {"variableCode": [{"value": code}]},
            "values": [{"value": [{"dateTime": t, "value": v} for t, v in entries]}]}


def test_gauge_payloads(spark):
    good = json.dumps({"value": {"timeSeries": [
        series("00065", [("2025-11-02T01:15:00.000-05:00", "1.5"), ("2025-11-02T01:30:00.000-05:00", "Eqp")]),
        series("00060", [("2025-11-02T01:15:00.000-05:00", "-999999")]),
        series("00065", [("2025-11-02T01:45:00.000-05:00", "")]),
        {"variable": {"variableCode": []}, "values": [{"value": [{"dateTime": "2025-11-02T01:15:00.000-05:00", "value": "9"}]}]},
    ]}})
    rows = [
        (1, "00000004", dt.datetime(2025, 11, 3), 200, good),
        # made-up error page and a body cut in half, as failed downloads look
        (2, "00000004", dt.datetime(2025, 11, 3), 503, "<html>Service Unavailable</html>"),
        (3, "00000004", dt.datetime(2025, 11, 3), 200, good[: len(good) // 2]),
        (4, "00000004", dt.datetime(2025, 11, 3), 200, None),
        (5, "00000004", dt.datetime(2025, 11, 3), 200, json.dumps({"value": {"timeSeries": []}})),
    ]
    df = spark.createDataFrame(rows, "fetch_id bigint, site_id string, fetched_at timestamp, http_status int, body string")
    out = sorted(tuple(r) for r in decode_gauge_payloads(df).collect())
    # the repeated stage code keeps only its last element; the element without a code gives nothing
    assert [(r[0], r[2], r[3], r[5]) for r in out] == [(1, "00060", 0, -999999.0), (1, "00065", 0, None)]
    assert out[0][4] == dt.datetime(2025, 11, 2, 6, 15)


def test_hourly_rain_payloads_and_dst(spark):
    # An autumn download in US Central: 01:00 occurs twice.
    body = json.dumps({"hourly": {"time": ["2025-11-02T00:00", "2025-11-02T01:00", "2025-11-02T01:00",
                                           "2025-11-02T03:00"],
                                  "precipitation": [0.5, 1.0, 2.0, 0.25]},
                       "timezone": "America/Chicago"})
    rows = [(1, "P1", dt.datetime(2025, 11, 3, 12), body),
            # made-up error body and truncated body
            (2, "P1", dt.datetime(2025, 11, 2, 12), json.dumps({"error": True, "reason": "bad"})),
            (3, "P1", dt.datetime(2025, 11, 2, 12), body[:30])]
    payloads = spark.createDataFrame(rows, "fetch_id bigint, location_id string, fetched_at timestamp, body string")
    decoded = decode_hourly_rain(payloads)
    assert decoded.count() == 4
    sites = spark.createDataFrame([("P1", 7, 1, "x", 0.0, 0.0)],
                                  "location_id string, network_id bigint, slot int, name string, lat double, lon double")
    nets = spark.createDataFrame([(7, "n", "America/Chicago", None, dt.datetime(2024, 1, 1))],
                                 "network_id bigint, name string, time_zone string, crest_ft double, created_at timestamp")
    wall = {r["ts_local"]: r["precip"] for r in hourly_rain(decoded, sites).collect()}
    # the repeated label sums both; the missing 02:00 label is filled with 0
    assert wall == {dt.datetime(2025, 11, 2, 0): 0.5, dt.datetime(2025, 11, 2, 1): 3.0,
                    dt.datetime(2025, 11, 2, 2): 0.0, dt.datetime(2025, 11, 2, 3): 0.25}
    utc = {r["ts"]: r["precip"] for r in rain_utc_alignment(payloads, nets, sites).collect()}
    # first 01:00 is daylight time (UTC-5), the second standard time (UTC-6)
    assert utc == {dt.datetime(2025, 11, 2, 5): 0.5, dt.datetime(2025, 11, 2, 6): 1.0,
                   dt.datetime(2025, 11, 2, 7): 2.0, dt.datetime(2025, 11, 2, 9): 0.25}


def test_bad_entries_cost_only_themselves(spark):
    # Made-up downloads, each with one malformed entry between good ones.
    times = ["2025-11-10T00:00", "10 Nov 25", "2025-11-10T02:00"]
    rain = [(1, "P1", dt.datetime(2025, 11, 11), json.dumps({"hourly": {"time": times, "precipitation": [1.0, 2.0, 3.0]}}))]
    payloads = spark.createDataFrame(rain, "fetch_id bigint, location_id string, fetched_at timestamp, body string")
    sites = spark.createDataFrame([("P1", 7, 1)], "location_id string, network_id bigint, slot int")
    nets = spark.createDataFrame([(7, "UTC")], "network_id bigint, time_zone string")
    assert {r["ts"].hour: r["precip"] for r in rain_utc_alignment(payloads, nets, sites).collect()} == {0: 1.0, 2: 3.0}
    spans = ["PT6H", "PT99999999999999999999H", "P999999999999999999DT1H", "P2000000000D", "six hours"]
    values = [{"validTime": f"2025-11-10T13:00:00+00:00/{s}", "value": 1.0} for s in spans]
    body = json.dumps({"properties": {"quantitativePrecipitation": {"values": values}}})
    df = spark.createDataFrame([(1, 7, dt.datetime(2025, 11, 10, 12), body)], "fetch_id bigint, network_id bigint, issued_at timestamp, body string")
    assert [r["duration_hours"] for r in decode_rain_forecast(df).orderBy("pos").collect()] == [6, None, None, None, 0]


def test_rain_forecast(spark):
    body = json.dumps({"properties": {"quantitativePrecipitation": {"values": [
        {"validTime": "2025-11-10T13:00:00+00:00/PT6H", "value": 21.46},
        {"validTime": "2025-11-10T19:00:00-05:00/P1DT12H", "value": None}]}}})
    df = spark.createDataFrame([(1, 7, dt.datetime(2025, 11, 10, 12), body), (2, 7, dt.datetime(2025, 11, 10, 12), "{}")],
                               "fetch_id bigint, network_id bigint, issued_at timestamp, body string")
    out = [tuple(r) for r in decode_rain_forecast(df).orderBy("pos").collect()]
    assert [(r[3], r[4], r[5], r[6]) for r in out] == [
        (0, dt.datetime(2025, 11, 10, 13), 6, 21.46), (1, dt.datetime(2025, 11, 11, 0), 36, None)]


def test_rating_params(spark):
    files = [("a", dt.datetime(2025, 1, 1), json.dumps({"piecewise_breakpoint": 3.0, "low_flow": {"A": 1, "B": 2},
                                                       "high_flow": {"A": 0.0, "B": 2.5}, "extra": [1]}, indent=2)),
             ("b", dt.datetime(2025, 1, 1), json.dumps({"low_flow": {"A": 1, "B": 2}, "high_flow": {"A": 3, "B": 4}})),
             ("c", dt.datetime(2025, 1, 1), json.dumps({"low_flow": {"A": 1}}))]
    df = spark.createDataFrame(files, "site_id string, updated_at timestamp, body string")
    out = {r["site_id"]: r for r in decode_rating_params(df).collect()}
    assert out["a"]["complete"] and out["a"]["high_a"] == 0.0 and out["a"]["breakpoint"] == 3.0
    assert out["b"]["complete"] and out["b"]["breakpoint"] == 2.5
    assert not out["c"]["complete"]
