"""Six-hour forecasters of its own for every river network and target.

A forecaster is a ridge regression of the target's change on the model inputs and the current value.
All of them are fitted in one aggregation: tasks reduce their rows to counts, means and co-moments per
network, target and time block. These merge in any order, so neither the number of networks nor the
length of a series matters. Merging the blocks in order of time gives, without reading any row again, the
errors that a forecaster of the earlier blocks makes on the next one; they decide the penalty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydroflux.config import MIN_TRAINING_ROWS, MODEL_INPUTS, TARGETS

#: Length of a time block in days.
BLOCK_DAYS = 2
#: Penalties per row and unit of variance; the last choice beyond them is a forecast of no change.
PENALTIES = (1e-6, 1e-4, 1e-2, 1e-1, 1.0, 10.0)

#: The penalty where there is no later block to test it on.
UNTESTED = 1e-2

#: Count, means and co-moments of some rows, label last.
Moments = tuple[int, np.ndarray, np.ndarray]

MODEL_COLUMNS = "network_id bigint, target string, held_back boolean, rows bigint, penalty double, intercept double, weights array<double>"


def moments_of(values: np.ndarray) -> Moments:
    """Moments of a matrix of rows."""
    mean = values.mean(axis=0)
    return len(values), mean, (values - mean).T @ (values - mean)


def merged(parts: Iterable[Moments]) -> Moments:
    """Moments of all rows behind some moments."""
    counts, means, scatters = zip(*parts)
    weights = np.array(counts, float)
    mean = weights @ np.stack(means) / weights.sum()
    apart = np.stack(means) - mean
    return int(weights.sum()), mean, np.sum(scatters, axis=0) + (apart * weights[:, None]).T @ apart


def ridge(moments: Moments, penalty: float) -> tuple[float, np.ndarray]:
    """Intercept and weights that minimise squared error plus ``penalty`` per row on standardised weights."""
    n, mean, scatter = moments
    spread = np.sqrt(np.diag(scatter)[:-1] / n)
    # An input that hardly varies beside its size carries rounding errors only.
    known = spread > 1e-9 * (1 + np.abs(mean[:-1]))
    weights = np.zeros(len(spread))
    if known.any():
        scale = spread[known]
        gram = scatter[:-1, :-1][np.ix_(known, known)] / np.outer(scale, scale) / n
        cross = scatter[:-1, -1][known] / scale / n
        weights[known] = np.linalg.solve(gram + penalty * np.eye(len(scale)), cross) / scale
    return float(mean[-1] - weights @ mean[:-1]), weights


def squared_error(moments: Moments, intercept: float, weights: np.ndarray) -> float:
    """Sum of squared errors of a forecaster over the rows behind some moments."""
    n, mean, scatter = moments
    signed = np.r_[-weights, 1.0]
    return float(signed @ scatter @ signed + n * (signed @ mean - intercept) ** 2)


def fitted(blocks: dict[int, list[Moments]]) -> tuple[int, float | None, float, np.ndarray]:
    """Rows, penalty, intercept and weights of the forecaster that would have erred least so far.

    Each block is forecast from those before it, once these hold a third of all rows. The penalty is
    null where no change was the better forecast.
    """
    ordered = [merged(blocks[k]) for k in sorted(blocks)]
    full, before = merged(ordered), None
    nothing = (0.0, np.zeros(len(full[1]) - 1))
    errors = dict.fromkeys((*PENALTIES, None), 0.0)
    for block in ordered:
        if before and 3 * before[0] >= full[0]:
            for penalty in errors:
                errors[penalty] += squared_error(block, *(nothing if penalty is None else ridge(before, penalty)))
        before = merged([before, block]) if before else block
    penalty = min(errors, key=errors.get) if any(errors.values()) else UNTESTED
    return full[0], penalty, *(nothing if penalty is None else ridge(full, penalty))


def train_network_models(rows: DataFrame, inputs: tuple[str, ...] = MODEL_INPUTS, min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Forecasters per network and target: one of all rows, and one (``held_back``) of the rows with part 'fit'.

    ``rows`` are :func:`hydroflux.operators.models.change_rows`. Pairs with fewer than ``min_rows`` rows get
    no forecaster. ``weights`` belong to the inputs and, last, to the current value.
    """
    features = [*inputs, "current"]
    change = (F.col("label") - F.col("current")).alias("change")
    block = F.floor(F.datediff(F.col("ts"), F.lit("1970-01-01").cast("date")) / BLOCK_DAYS).cast("int").alias("block")
    fit = F.coalesce(F.col("part") == "fit", F.lit(False)).alias("fit")
    keys = ["network_id", "target", "fit", "block"]

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, part in batch.groupby(keys):
                n, mean, scatter = moments_of(part[[*features, "change"]].to_numpy(float))
                found.append((*key, n, mean, scatter.ravel()))
            yield pd.DataFrame(found, columns=[*keys, "n", "mean", "scatter"])

    def trained(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        out = []
        for held_back in (False, True):
            blocks: dict[int, list[Moments]] = {}
            for p in parts[parts["fit"] | (not held_back)].itertuples():
                blocks.setdefault(p.block, []).append((p.n, np.array(p.mean), np.array(p.scatter).reshape(len(p.mean), -1)))
            if sum(m[0] for b in blocks.values() for m in b) >= min_rows:
                n, penalty, intercept, weights = fitted(blocks)
                out.append((*key, held_back, n, penalty, intercept, weights))
        return pd.DataFrame(out, columns=[c.split()[0] for c in MODEL_COLUMNS.split(", ")])

    moments = rows.select("network_id", "target", fit, block, *features, change).mapInPandas(
        reduced, "network_id bigint, target string, fit boolean, block int, n bigint, mean array<double>, scatter array<double>")
    return moments.groupBy("network_id", "target").applyInPandas(trained, MODEL_COLUMNS)


def forecast(inputs: tuple[str, ...] = MODEL_INPUTS) -> Column:
    """The forecast value from a forecaster's columns beside the inputs and ``current``."""
    terms = [F.get("weights", F.lit(k)) * F.col(c) for k, c in enumerate([*inputs, "current"])]
    return F.col("current") + F.col("intercept") + sum(terms[1:], terms[0])


def held_out_errors(rows: DataFrame, models: DataFrame, pairs: DataFrame, inputs: tuple[str, ...] = MODEL_INPUTS) -> DataFrame:
    """Mean absolute errors on each network's later rows, of no change and of the forecaster held back from them.

    ``pairs`` lists the networks and targets to report. Columns: network_id, target, fit_rows, test_rows,
    trained, no_change_error, model_error.
    """
    keys = ["network_id", "target"]
    test = F.col("part") == "test"
    scored = rows.join(models.where("held_back"), keys, "left")
    errors = scored.groupBy(*keys).agg(
        F.count_if(F.col("part") == "fit").alias("fit_rows"), F.count_if(test).alias("test_rows"),
        F.max(F.col("weights").isNotNull()).alias("trained"),
        F.avg(F.when(test, F.abs(F.col("label") - F.col("current")))).alias("no_change_error"),
        F.avg(F.when(test, F.abs(F.col("label") - forecast(inputs)))).alias("model_error"))
    none = {"fit_rows": 0, "test_rows": 0, "trained": False}
    return pairs.join(errors, keys, "left").fillna(none).select(*keys, *none, "no_change_error", "model_error")


def network_forecasts(inputs_now: DataFrame, models: DataFrame, inputs: tuple[str, ...] = MODEL_INPUTS,
                      targets: tuple[str, ...] = TARGETS) -> DataFrame:
    """Current and forecast value per network and target, by each network's own forecaster of all rows.

    ``inputs_now`` has one row per network, with its targets' current values. Pairs without a forecaster
    or current value are left out. Columns: network_id, ts, target, current, forecast.
    """
    values = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("current")) for t in targets])
    now = inputs_now.select("network_id", "ts", *inputs, F.explode(values).alias("v")).select("network_id", "ts", *inputs, "v.*")
    scored = now.join(models.where("not held_back"), ["network_id", "target"]).where("current is not null")
    return scored.select("network_id", "ts", "target", "current", forecast(inputs).alias("forecast"))
