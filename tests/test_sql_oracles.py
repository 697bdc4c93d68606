"""Each job with a SQL statement of its result agrees with DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from hydroflux.plans import jobs
from hydroflux.plans.oracles import oracle_queries

from compare import same_rows

TABLES = ("networks", "gauge_sites", "rain_sites", "gauge_readings", "gauge_payloads", "rain_payloads",
          "forecast_payloads", "rating_params", "official_ratings")


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    got = getattr(jobs, name)(spark, root)
    cols = got.columns
    want = duck(root).execute(f"SELECT {', '.join(cols)} FROM ({oracle_queries()[name]})").fetchall()
    ok, msg = same_rows([tuple(r) for r in got.collect()], want, rel=1e-8)
    assert ok, f"{name} on {folder}: {msg}"
