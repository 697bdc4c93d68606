"""Storms and gauge peaks on hand-made hours."""

from __future__ import annotations

import datetime as dt

from hydroflux.operators.storms import storm_response

START = dt.datetime(2026, 1, 1)


def hour(k):
    return START + dt.timedelta(hours=k)


def test_storms_split_at_dry_hours_and_stop_at_the_next_storm(spark):
    # Wet hours 2 and 9 have six dry hours between them, 9 and 17 have seven.
    rain = [(1, "a", hour(k), mm) for k, mm in ((2, 2.0), (3, 0.0), (9, 4.0), (17, 1.0), (500, 3.0))]
    rain += [(1, "b", hour(2), 0.0), (2, "c", hour(1), 0.0)]
    # The level rises until the second storm, whose own peak is reached twice.
    level = {k: float(k) for k in range(17)} | {k: 50.0 for k in (20, 22)} | {17: None}
    gauges = [(1, hour(k), level.get(k, 1.0), None) for k in range(100)]
    got = storm_response(
        spark.createDataFrame(rain, "network_id int, location_id string, ts timestamp_ntz, precip double"),
        spark.createDataFrame(gauges, "network_id int, ts timestamp_ntz, lake_height double, outlet_flow double"),
        series=("lake_height", "outlet_flow")).orderBy("storm_start", "series").collect()
    assert [tuple(r) for r in got] == [
        (1, hour(2), "lake_height", hour(9), 5.0, 2.0, 16.0, 14), (1, hour(2), "outlet_flow", hour(9), 5.0, None, None, None),
        (1, hour(17), "lake_height", hour(17), 1.0, None, 50.0, 3), (1, hour(17), "outlet_flow", hour(17), 1.0, None, None, None)]
