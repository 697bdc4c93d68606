"""Published forecasts on hand-worked rows, and from landed tables to cards."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from hydroflux.operators.training import scoring_inputs
from hydroflux.plans import jobs
from hydroflux.plans.inputs import Inputs

NOON, SUMMER = dt.datetime(2026, 1, 15, 12), dt.datetime(2025, 7, 1, 18)


@pytest.fixture(scope="module")
def sites(spark):
    """Network 1 has no lake; network 2 has all roles."""
    rows = [(1, "midstream", " Mill Bridge "), (1, "rated", "Ford"), (1, "outlet", "Weir"), (1, "other", "Old gauge")]
    rows += [(2, role, role.title()) for role in ("midstream", "rated", "lake", "outlet")]
    return spark.createDataFrame(rows, "network_id bigint, role string, station string")


class Fixed:
    """Stands for a saved forecaster with one answer, or for one that fails."""

    def __init__(self, value):
        self.value = value

    def transform(self, rows):
        if self.value is None:
            raise RuntimeError("made-up failure")
        return rows.withColumn("prediction", F.lit(self.value))


def test_landed_tables_become_forecasts_documents_and_cards(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = jobs.forecast_now(spark, root).collect()
    now = {r.network_id: r for r in scoring_inputs(Inputs(spark, root).features()).collect()}
    assert rows and {r.network_id for r in rows} == set(now)
    for r in rows:
        value = now[r.network_id][r.target]
        assert r.valid_at == now[r.network_id].ts + dt.timedelta(hours=6)
        assert r.current_value in (None, 0.0) if value is None else abs(r.current_value - value) <= 0.00501
    docs = {r.network_id: json.loads(r.doc) for r in jobs.forecast_documents(spark, root).collect()}
    assert {(n, t) for n, d in docs.items() for t in d if t != "timestamp"} == {(r.network_id, r.target) for r in rows}
    outlets = sum(r.target == "outlet_flow" for r in rows)
    assert jobs.dashboard_cards(spark, root).count() == len(rows) + outlets
