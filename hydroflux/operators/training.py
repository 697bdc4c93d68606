"""From the feature table to training and scoring rows.

Gap filling, labels and the latest row are per-network operations over the hourly
feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroflux.config import HORIZON_ROWS, MIN_TRAINING_ROWS, MODEL_INPUTS, TARGETS
from hydroflux.operators.long_series import filled, over_rows


def value_columns(df: DataFrame) -> list[str]:
    """Every column but the row key."""
    return [c for c in df.columns if c not in ("network_id", "ts")]


def gap_fill(features: DataFrame) -> DataFrame:
    """Per network: carry each value forward without limit, then fill leading gaps from
    the first later value. A column missing throughout a network stays missing."""
    return filled(features, value_columns(features))


def label_name(target: str) -> str:
    return f"target_{target}_{HORIZON_ROWS}h"


def with_horizon_labels(filled: DataFrame, targets: tuple[str, ...] = TARGETS) -> DataFrame:
    """Filled rows plus each target's value ``HORIZON_ROWS`` rows later in its network."""
    return over_rows(filled, lambda w: [F.lead(t, HORIZON_ROWS).over(w).alias(label_name(t)) for t in targets], after=HORIZON_ROWS)


def horizon_labels(filled: DataFrame, targets: tuple[str, ...] = TARGETS) -> DataFrame:
    """Per row, each target's filled value six rows ahead (null on the last six rows)."""
    return with_horizon_labels(filled, targets).select("network_id", "ts", *[label_name(t) for t in targets])


def training_rows(filled: DataFrame, targets: tuple[str, ...] = TARGETS,
                  inputs: tuple[str, ...] = MODEL_INPUTS) -> DataFrame:
    """Per target, the labelled rows whose label and every model input are present.
    Columns: network_id, ts, target, <inputs>, label."""
    labelled = with_horizon_labels(filled, targets)
    stacked = labelled.select(
        "network_id", "ts", *inputs,
        F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(label_name(t)).alias("label"))
                            for t in targets])).alias("t"),
    )
    complete = F.col("t.label").isNotNull()
    for c in inputs:
        complete = complete & F.col(c).isNotNull()
    return stacked.where(complete).select("network_id", "ts", F.col("t.target").alias("target"), *inputs,
                                          F.col("t.label").alias("label"))


def training_coverage(rows: DataFrame, targets: tuple[str, ...] = TARGETS,
                      min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Complete training rows per target, every target listed, and whether it trains."""
    spark = rows.sparkSession
    names = spark.createDataFrame([(t,) for t in targets], "target string")
    counts = rows.groupBy("target").agg(F.count(F.lit(1)).alias("training_rows"))
    out = names.join(counts, "target", "left").select(
        "target", F.coalesce("training_rows", F.lit(0)).cast("bigint").alias("training_rows"))
    return out.withColumn("trained", F.col("training_rows") >= min_rows)


def latest_feature_row(features: DataFrame) -> DataFrame:
    """Each network's row with the greatest ts, unfilled. A ``max_by`` aggregate, so no
    network's rows are sorted in one task."""
    cols = value_columns(features)
    latest = features.groupBy("network_id").agg(
        F.max_by(F.struct("ts", *cols), F.col("ts")).alias("r"))
    return latest.select("network_id", *[F.col(f"r.{c}").alias(c) for c in ("ts", *cols)])


def scoring_inputs(features: DataFrame, inputs: tuple[str, ...] = MODEL_INPUTS,
                   targets: tuple[str, ...] = TARGETS) -> DataFrame:
    """Each network's latest row ready to score: every model input is its last present
    value up to that row (forward only), every target keeps the row's own value.
    Networks whose inputs stay incomplete are left out."""
    agg = features.groupBy("network_id").agg(
        F.max("ts").alias("ts"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("ts"))).alias(c) for c in inputs],
        *[F.max_by(c, F.col("ts")).alias(c) for c in targets],
    )
    complete = F.lit(True)
    for c in inputs:
        complete = complete & F.col(c).isNotNull()
    return agg.where(complete).select("network_id", "ts", *inputs, *targets)

