"""The refresh cycle: collect, build features, train, forecast, publish.

Each step writes its output under the cycle's folder and records itself in a step log
only after its output is complete. Re-running a cycle after a stop skips logged steps
and resumes at the first unfinished one; later steps read what earlier steps wrote.
"""

from __future__ import annotations

import os
import time
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hydroflux.config import FOREST_DEPTH
from hydroflux.operators import models as ml
from hydroflux.operators import rain as rn
from hydroflux.operators import reports as rp
from hydroflux.operators import training as tr
from hydroflux.plans.inputs import Inputs
from hydroflux.sources.files import write_documents, write_table

STEPS = ("gauges", "rain", "forecast_rain", "features", "models", "forecasts")


def _done(spark: SparkSession, log: str) -> set[str]:
    try:
        return {r["step"] for r in spark.read.parquet(log).select("step").collect()}
    except AnalysisException:
        return set()


def refresh_once(spark: SparkSession, root: str, out: str, depth: int = FOREST_DEPTH) -> DataFrame:
    """Run (or resume) one refresh cycle into ``out``; returns the step log."""
    log = os.path.join(out, "_steps")
    done = _done(spark, log)
    i = Inputs(spark, root)

    def path(step: str) -> str:
        return os.path.join(out, step)

    def record(step: str, status: str):
        spark.createDataFrame([(step, status, datetime.now(timezone.utc))],
                              "step string, status string, finished_at timestamp").write.mode("append").parquet(log)

    for step in STEPS:
        if step in done:
            continue
        if step == "gauges":
            write_table(i.recent_gauges(), path(step))
        elif step == "rain":
            write_table(rn.collect_regional_rain(i.rain_hourly), path(step))
        elif step == "forecast_rain":
            write_table(rn.collect_rain_forecast(i.forecast_payloads), path(step))
        elif step == "features":
            write_table(i.features(), path(step))
        elif step == "models":
            features = spark.read.parquet(path("features"))
            rows = write_table(tr.training_rows(tr.gap_fill(features)), os.path.join(path(step), "_training_rows"))
            coverage = write_table(tr.training_coverage(rows), os.path.join(path(step), "_coverage"))
            trained = [r["target"] for r in coverage.where("trained").collect()]
            ml.train_models(rows, trained, path(step), depth)
        elif step == "forecasts":
            features = spark.read.parquet(path("features"))
            inputs = tr.scoring_inputs(features).checkpoint()
            models = ml.load_models(path("models"))
            rows = write_table(rp.forecast_rows(inputs, ml.predict(models, inputs), i.sites), path(step))
            write_documents(rp.forecast_documents(rows), os.path.join(out, "documents"), "network_id")
        record(step, "done")
    return spark.read.parquet(log)


def run_hourly(spark: SparkSession, root: str, base: str, cycles: int | None = None, period_s: int = 3600) -> None:
    """Run a refresh cycle every ``period_s`` seconds, one folder per UTC hour; a
    restarted process resumes the current hour's cycle where it stopped."""
    n = 0
    while cycles is None or n < cycles:
        hour = datetime.now(timezone.utc).strftime("%Y%m%dT%H")
        started = time.monotonic()
        refresh_once(spark, root, os.path.join(base, hour))
        n += 1
        if cycles is not None and n >= cycles:
            break
        time.sleep(max(0.0, period_s - (time.monotonic() - started)))
