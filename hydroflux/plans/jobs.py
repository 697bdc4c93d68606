"""Jobs over a dataset folder of landed tables.

Each job takes a session and the folder ``root`` holding the landed parquet tables and
returns its result as a DataFrame. Jobs that publish a table write it under the shared
work folder (``spark.checkpoint.dir``) and return the written table.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroflux.config import FOREST_DEPTH, FOREST_TREES, MIN_TRAINING_ROWS, REPORT_TZ, TARGETS
from hydroflux.functions.numeric import round_half_away
from hydroflux.functions.time import annual_sine, day_of_year, hours_later, local_label
from hydroflux.operators import features as feat
from hydroflux.operators import forecast_ranges as fr
from hydroflux.operators import models as ml
from hydroflux.operators import network_models as nm
from hydroflux.operators import rain as rn
from hydroflux.operators import rating as rt
from hydroflux.operators import readings as rd
from hydroflux.operators import reports as rp
from hydroflux.operators import storms as st
from hydroflux.operators import timeseries as tsr
from hydroflux.operators import training as tr
from hydroflux.plans.inputs import Inputs
from hydroflux.session import home_dir, run_dir
from hydroflux.sources import payloads as pl
from hydroflux.sources.day_table import DayTable, on_days
from hydroflux.sources.files import (publish_folder, published_folder, read_series_csv, write_documents, write_series_csv,
                                     write_table)

# ---------------------------------------------------------------- readings


def label_measures(spark: SparkSession, root: str) -> DataFrame:
    """Current valid stage and flow readings named by role and measure."""
    i = Inputs(spark, root)
    return rd.label_measures(i.readings, i.sites, *i.span)


def hourly_series_mean(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean and count per gauge series."""
    return tsr.hourly_series_mean(Inputs(spark, root).labelled)


def resample_series(spark: SparkSession, root: str, minutes: int = 1440) -> DataFrame:
    """Bucket means, counts and extremes per gauge series (daily by default)."""
    return tsr.resample_series(Inputs(spark, root).labelled, minutes)


def gauge_outages(spark: SparkSession, root: str) -> DataFrame:
    """Sensor outage intervals per gauge series (hours without a valid reading)."""
    return tsr.series_outages(tsr.hourly_series_mean(Inputs(spark, root).labelled))


def upstream_travel_time(spark: SparkSession, root: str, max_lag: int = 24) -> DataFrame:
    """Correlation of downstream with earlier upstream series per lag, with the best lag marked."""
    return tsr.upstream_travel_time(tsr.hourly_gauge_table(Inputs(spark, root).labelled), max_lag)


def dense_hourly_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every hour of each network's observed range."""
    return tsr.dense_hourly_grid(Inputs(spark, root).labelled)


def hourly_gauge_table(spark: SparkSession, root: str) -> DataFrame:
    """Dense hourly table with one mean column per role and measure."""
    return tsr.hourly_gauge_table(Inputs(spark, root).labelled)


def quarantine_readings(spark: SparkSession, root: str) -> DataFrame:
    """Write rule-breaking landed rows to a quarantine table and the rest to a valid
    table; return the quarantine table."""
    i = Inputs(spark, root)
    out = run_dir(spark, "quarantine")
    write_table(rd.valid_readings(i.readings, i.sites, *i.span), os.path.join(out, "valid"))
    return write_table(rd.quarantine_readings(i.readings, i.sites, *i.span), os.path.join(out, "quarantine"))


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Daily landing and coverage audit per site and gauge code."""
    i = Inputs(spark, root)
    return rd.station_coverage(i.readings, i.sites, *i.span)


def arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Daily landing-delay audit per site and code."""
    i = Inputs(spark, root)
    return rd.arrival_lateness(i.readings, *i.span)


def merge_readings(spark: SparkSession, root: str, batches: int = 3, path: str | None = None) -> DataFrame:
    """Upsert the landed readings, in ``batches`` equal spans of landing time, into a keyed table and return it.

    The table is a fresh one, or that at ``path``: there a run that was stopped goes on after
    its last committed batch, as long as the landed readings are the same.
    """
    from hydroflux.streaming.store import ReadingStore

    store = ReadingStore(spark, path or run_dir(spark, "readings_store"))
    for number, batch in enumerate(rd.landing_batches(Inputs(spark, root).readings, batches)):
        store.upsert(batch, batch_id=number)
    return store.table()


def collect_gauges(spark: SparkSession, root: str, days: int = 5, as_of: datetime | None = None) -> DataFrame:
    """Wide gauge table at exact instants over each network's trailing days, written out."""
    wide = Inputs(spark, root).recent_gauges(days, as_of)
    return write_table(wide, os.path.join(run_dir(spark, "gauges_wide"), "table"))


# ---------------------------------------------------------------- payloads and rain


def decode_gauge_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Instantaneous-value downloads flattened to entries."""
    return pl.decode_gauge_payloads(Inputs(spark, root).gauge_payloads)


def decode_hourly_rain(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rain downloads flattened to wall-clock rows."""
    return pl.decode_hourly_rain(Inputs(spark, root).rain_payloads)


def decode_rain_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Rain forecasts flattened to intervals."""
    return pl.decode_rain_forecast(Inputs(spark, root).forecast_payloads)


def hourly_rain(spark: SparkSession, root: str) -> DataFrame:
    """Observed rain per location and wall-clock hour, zero-filled."""
    return Inputs(spark, root).rain_hourly


def hourly_forecast_rain(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rain per network and UTC hour from the latest issue."""
    return Inputs(spark, root).forecast_hourly


def rain_utc_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Observed rain per location on true UTC hours."""
    i = Inputs(spark, root)
    return rn.rain_utc_alignment(i.rain_payloads, i.networks, i.rain_sites)


def rain_download_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How rain values differ between overlapping downloads."""
    i = Inputs(spark, root)
    return rn.rain_download_revisions(pl.decode_hourly_rain(i.rain_payloads), i.rain_sites)


def rain_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rain against the rain later observed, by location and days ahead."""
    i = Inputs(spark, root)
    observed = rn.rain_utc_alignment(i.rain_payloads, i.networks, i.rain_sites)
    return rn.rain_forecast_accuracy(pl.decode_rain_forecast(i.forecast_payloads), observed)


def storm_response(spark: SparkSession, root: str, dry_hours: int = 6) -> DataFrame:
    """Every storm per network with its rain and the peak of each forecast gauge after it."""
    i = Inputs(spark, root)
    rain = rn.rain_utc_alignment(i.rain_payloads, i.networks, i.rain_sites)
    return st.storm_response(rain, tsr.hourly_gauge_table(i.labelled), dry_hours)


def collect_regional_rain(spark: SparkSession, root: str, days: int = 5) -> DataFrame:
    """Wide wall-clock rain per network for recent days, written out."""
    wide = rn.collect_regional_rain(Inputs(spark, root).rain_hourly, days)
    return write_table(wide, os.path.join(run_dir(spark, "rain_wide"), "table"))


def collect_rain_forecast(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Entries of each network's latest forecast, written out."""
    rows = rn.collect_rain_forecast(Inputs(spark, root).forecast_payloads, as_of)
    return write_table(rows, os.path.join(run_dir(spark, "forecast_latest"), "table"))


# ---------------------------------------------------------------- rating


def effective_rating_params(spark: SparkSession, root: str) -> DataFrame:
    """Rating in force per rated site."""
    return Inputs(spark, root).params


def rated_flow_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Flow estimate of every valid rated-site stage reading."""
    i = Inputs(spark, root)
    return rt.rated_flow_estimate(i.labelled, i.params)


def calibrated_flow_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Flow estimate of every valid rated-site stage reading after a new calibration from the
    downloads: the calibrated parameters are stored as rating files, which then are in force."""
    i = Inputs(spark, root)
    calibration = rt.calibrate(materialised_pairs(spark, root))
    files = rt.with_calibration(i.rating_files, calibration)
    i.rating_files = write_table(files, os.path.join(run_dir(spark, "rating_files"), "rating_params.parquet"))
    return rt.rated_flow_estimate(i.labelled, i.params)


def pair_stage_flow(spark: SparkSession, root: str) -> DataFrame:
    """Positive stage/flow pairs from raw downloads."""
    return rt.pair_stage_flow(Inputs(spark, root).gauge_payloads)


def materialised_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Stage/flow pairs from downloads, checkpointed for jobs that read them more than once."""
    return rt.pair_stage_flow(Inputs(spark, root).gauge_payloads).checkpoint()


def median_breakpoint(spark: SparkSession, root: str) -> DataFrame:
    """Exact median pair stage per site."""
    return rt.median_breakpoint(rt.pair_stage_flow(Inputs(spark, root).gauge_payloads))


def assign_segment(spark: SparkSession, root: str) -> DataFrame:
    """Pairs marked low or high branch."""
    pairs = materialised_pairs(spark, root)
    return rt.assign_segment(pairs, rt.median_breakpoint(pairs))


def fit_power_law(spark: SparkSession, root: str) -> DataFrame:
    """Power-law fit per site and branch."""
    pairs = materialised_pairs(spark, root)
    return rt.fit_power_law(rt.assign_segment(pairs, rt.median_breakpoint(pairs)))


def calibrate_rating(spark: SparkSession, root: str) -> DataFrame:
    """Calibrate ratings from downloads; write the pairs and one parameter document per
    site; return the calibration."""
    out = run_dir(spark, "calibration")
    pairs = write_table(rt.pair_stage_flow(Inputs(spark, root).gauge_payloads), os.path.join(out, "pairs"))
    calibration = write_table(rt.calibrate(pairs), os.path.join(out, "calibration"))
    write_documents(rt.rating_documents(calibration), os.path.join(out, "documents"), "site_id")
    return calibration


def calibrate_best_breakpoint(spark: SparkSession, root: str) -> DataFrame:
    """Calibrate ratings with the breakpoint that suits each site's pairs best; write one parameter
    document per site; return the calibration beside the median breakpoint's fit."""
    out = run_dir(spark, "best_calibration")
    calibration = write_table(rt.calibrate_best(materialised_pairs(spark, root)), os.path.join(out, "calibration"))
    write_documents(rt.rating_documents(calibration), os.path.join(out, "documents"), "site_id")
    return calibration


def rating_curve_samples(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Both fitted branches sampled over each site's stage range."""
    pairs = materialised_pairs(spark, root)
    return rt.rating_curve_samples(rt.calibrate(pairs), pairs, points)


def rating_params_documents(spark: SparkSession, root: str) -> DataFrame:
    """One JSON parameter document per calibrated site, written out."""
    docs = rt.rating_documents(rt.calibrate_rating(Inputs(spark, root).gauge_payloads))
    out = run_dir(spark, "rating_documents")
    written = write_table(docs, os.path.join(out, "table"))
    write_documents(written, os.path.join(out, "documents"), "site_id")
    return written


def load_official_rating(spark: SparkSession, root: str) -> DataFrame:
    """Published rating tables normalised to stage and flow, written out with point counts."""
    table = rt.load_official_rating(Inputs(spark, root).official)
    return write_table(table, os.path.join(run_dir(spark, "official_rating"), "table"))


def rating_vs_official(spark: SparkSession, root: str) -> DataFrame:
    """Rating in force against published rating points."""
    i = Inputs(spark, root)
    return rt.rating_vs_official(i.official, i.params)


def calibrate_from_readings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings fitted from the whole landed reading history."""
    # The median must be known before pairs are split by branch, so the pairs are read
    # twice: materialise them once instead of deriving them twice from raw readings.
    pairs = rt.reading_pairs(Inputs(spark, root).labelled).checkpoint()
    return rt.calibrate(pairs, keys=("network_id", "site_id"))


def pair_nearest_readings(spark: SparkSession, root: str, minutes: float = 15) -> DataFrame:
    """Each flow reading with the stage of its site measured nearest in time, at most ``minutes`` away."""
    return rt.nearest_pairs(Inputs(spark, root).labelled, timedelta(minutes=minutes))


def rating_shift_history(spark: SparkSession, root: str) -> DataFrame:
    """Rating fitted from each download alone and its shift since the site's previous download."""
    payloads = Inputs(spark, root).gauge_payloads
    return rt.rating_shift_history(payloads, rt.pair_stage_flow(payloads, keys=("fetch_id",)).checkpoint())


def official_rating_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """Flow of every valid rated-site stage reading, interpolated in its published rating table."""
    i = Inputs(spark, root)
    return rt.interpolated_flow(i.labelled, i.official)


def publish_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Calibrate every site from its downloads, store the rating files then in force where later
    runs find them, and return the rating each rated site now uses."""
    i = Inputs(spark, root)
    out = run_dir(spark, "ratings")
    calibration = write_table(rt.calibrate(materialised_pairs(spark, root)), os.path.join(out, "calibration"))
    folder = os.path.join(out, "rating_params")
    files = write_table(rt.with_calibration(i.rating_files, calibration), folder)
    publish_folder(spark, home_dir(spark, root, "ratings"), folder)
    return rt.ratings_in_use(i.sites, files, calibration)


def published_ratings(spark: SparkSession, root: str) -> DataFrame | None:
    """Rating files that ``publish_ratings`` last stored for ``root``; None before the first."""
    folder = published_folder(spark, home_dir(spark, root, "ratings"))
    return folder and spark.read.parquet(folder)


def exact_reading_breakpoint(spark: SparkSession, root: str) -> DataFrame:
    """Exact median pair stage per site from landed readings, found without ordering any site's stages."""
    pairs = rt.reading_pairs(Inputs(spark, root).labelled).select("site_id", "stage")
    return rt.selected_median(write_table(pairs, os.path.join(run_dir(spark, "reading_pairs"), "table")))


def approx_breakpoint(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median pair stage per site from landed readings."""
    return rt.approx_breakpoint(rt.reading_pairs(Inputs(spark, root).labelled))


# ---------------------------------------------------------------- features


def seasonal_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Day of year and its annual sine on every grid hour."""
    grid = tsr.dense_hourly_grid(Inputs(spark, root).labelled)
    doy = day_of_year(F.col("ts"))
    return grid.select("network_id", "ts", doy.alias("day_of_year"), annual_sine(doy).alias("seasonal_cycle"))


def local_time_label(spark: SparkSession, root: str) -> DataFrame:
    """Report-clock label and six-hour valid time on every grid hour."""
    grid = tsr.dense_hourly_grid(Inputs(spark, root).labelled)
    return grid.select("network_id", "ts", local_label(F.col("ts"), REPORT_TZ).alias("label"),
                       hours_later(F.col("ts"), 6).alias("valid_at"))


def hourly_stage_rain_flow(spark: SparkSession, root: str) -> DataFrame:
    """Rated stage, its lags, 72-hour rain and estimated flow on every grid hour."""
    i = Inputs(spark, root)
    return feat.stage_rain_flow(i.gauges, i.rain_on_labels, i.profile)


def feature_store(spark: SparkSession, root: str) -> DayTable:
    """The stored feature table of ``root``, which later runs find again."""
    return DayTable(spark, home_dir(spark, root, "features"))


def build_features(spark: SparkSession, root: str, ratings: DataFrame | None = None) -> DataFrame:
    """Build the hourly feature table and replace the stored copy; return it.

    ``ratings`` takes the place of the landed rating files, such as ``published_ratings``.
    """
    store = feature_store(spark, root)
    i = Inputs(spark, root)
    if ratings is not None:
        i.rating_files = ratings
    store.replace(i.features().withColumn("day", F.to_date("ts")))
    return store.read().drop("day")


def shared_feature_store(spark: SparkSession, root: str, writers: int = 2, ranges: int = 2) -> DataFrame:
    """Store the feature table by several writers at once, each with networks of its own and one commit
    per time range; then merge its files, drop outdated versions and return the table."""
    out = run_dir(spark, "shared_features")
    features = write_table(Inputs(spark, root).features().withColumn("day", F.to_date("ts")), os.path.join(out, "rows"))
    days = sorted(r["day"] for r in features.select("day").distinct().collect())
    table = DayTable(spark, os.path.join(out, "table"))

    def store(writer: int) -> None:
        own = F.pmod(F.hash("network_id"), F.lit(writers)) == writer
        for k in range(ranges):
            part = days[k * len(days) // ranges : (k + 1) * len(days) // ranges]
            if part:
                fresh = features.where(own & on_days(part))
                table.update(lambda rows: fresh if rows is None else rows.where(~own).unionByName(fresh), part)

    with ThreadPoolExecutor(writers) as pool:
        list(pool.map(store, range(writers)))
    if not days:
        table.replace(features)
    table.compact()
    table.expire(age=0)
    return table.read().drop("day")


def build_features_utc_rain(spark: SparkSession, root: str) -> DataFrame:
    """Feature table with observed rain on true UTC hours, written out."""
    features = Inputs(spark, root).features(utc_rain=True)
    return write_table(features, os.path.join(run_dir(spark, "features_utc"), "table"))


def series_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Feature table written as headed CSV and read back with its schema."""
    features = Inputs(spark, root).features()
    path = os.path.join(run_dir(spark, "features_csv"), "table")
    write_series_csv(features, path)
    return read_series_csv(spark, path, features.schema)


def rain_saturation(spark: SparkSession, root: str) -> DataFrame:
    """72-row rolling rain sums on every grid hour."""
    return feat.rain_saturation(Inputs(spark, root).feature_grid())


def upstream_lags(spark: SparkSession, root: str) -> DataFrame:
    """Upstream stage and flow 3 and 6 hours earlier."""
    return feat.upstream_lags(Inputs(spark, root).gauges)


def headwater_trend(spark: SparkSession, root: str) -> DataFrame:
    """Hour-to-hour change of headwater stage."""
    return feat.headwater_trend(Inputs(spark, root).gauges)


def lake_headroom(spark: SparkSession, root: str) -> DataFrame:
    """Lake distance below its crest per grid hour."""
    i = Inputs(spark, root)
    return feat.lake_headroom_table(i.gauges, i.profile)


def gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Feature table with gaps filled forward, then backward."""
    return tr.gap_fill(Inputs(spark, root).features())


def horizon_labels(spark: SparkSession, root: str) -> DataFrame:
    """Six-rows-ahead labels per target."""
    return tr.horizon_labels(tr.gap_fill(Inputs(spark, root).features()))


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Complete labelled rows per target."""
    return tr.training_rows(tr.gap_fill(Inputs(spark, root).features()))


def training_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Training row counts per target and whether each trains."""
    return tr.training_coverage(training_rows(spark, root))


def latest_feature_row(spark: SparkSession, root: str) -> DataFrame:
    """Each network's latest unfilled feature row."""
    return tr.latest_feature_row(Inputs(spark, root).features())


def scoring_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Each network's latest model input row, forward-filled only."""
    return tr.scoring_inputs(Inputs(spark, root).features())


def rebuild_feature_range(spark: SparkSession, root: str, start: datetime | None = None,
                          end: datetime | None = None) -> DataFrame:
    """Recompute the feature rows of a time range and replace only that range of the table that
    ``build_features`` stores; return the recomputed rows. Without a range, each network's last
    168 grid hours are rebuilt."""
    from hydroflux.plans.rebuild import rebuild_range

    return rebuild_range(Inputs(spark, root), feature_store(spark, root), start, end)


# ---------------------------------------------------------------- models and reports


def train(spark: SparkSession, root: str, depth: int = FOREST_DEPTH):
    """Build the features, write the training rows, count them per target, fit and save a
    forecaster per target with enough rows, and publish them for later runs.
    Returns (model folder, coverage rows, fitted models by target)."""
    model_dir = run_dir(spark, "models")
    rows = write_table(tr.training_rows(tr.gap_fill(build_features(spark, root))),
                       os.path.join(model_dir, "_training_rows"), ["target"])
    coverage = write_table(tr.training_coverage(rows), os.path.join(model_dir, "_coverage"))
    trained = [r["target"] for r in coverage.where("trained").select("target").collect()]
    models = ml.train_models(rows, trained, model_dir, depth)
    publish_folder(spark, home_dir(spark, root, f"forecasters-{depth}"), model_dir)
    return model_dir, coverage, models


def train_forecasters(spark: SparkSession, root: str, depth: int = FOREST_DEPTH) -> DataFrame:
    """Train and save the forecasters, write their importances and top drivers, and return
    training coverage per target."""
    model_dir, coverage, models = train(spark, root, depth)
    importances = write_table(ml.feature_importances(spark, models), os.path.join(model_dir, "_importances"))
    write_table(ml.top_drivers(importances), os.path.join(model_dir, "_top_drivers"))
    return coverage


def forecast_skill(spark: SparkSession, root: str, hours: int = 168, depth: int = FOREST_DEPTH) -> DataFrame:
    """Held-out accuracy of the forecasters on each network's last ``hours`` hours."""
    model_dir = run_dir(spark, "skill_models")
    filled = tr.gap_fill(write_table(Inputs(spark, root).features(), os.path.join(model_dir, "_features")))
    rows = write_table(tr.training_rows(filled), os.path.join(model_dir, "_training_rows"))
    current = filled.select("network_id", "ts", F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("current")) for t in TARGETS])).alias("c")).select(
        "network_id", "ts", "c.*")
    return ml.forecast_skill(rows, current, model_dir, hours, depth)


def train_change_forecasters(spark: SparkSession, root: str, depth: int = FOREST_DEPTH, trees: int = FOREST_TREES) -> DataFrame:
    """Train and save forecasters of each target's six-hour change, and return how they compare on
    later held-out hours with forecasters of the value and with no change."""
    model_dir = run_dir(spark, "change_models")
    features = write_table(Inputs(spark, root).features(), os.path.join(model_dir, "_features"))
    filled = tr.gap_fill(features)
    rows = write_table(ml.change_rows(tr.training_rows(filled), filled), os.path.join(model_dir, "_rows"), ["target"])
    enough = [r["target"] for r in tr.training_coverage(rows).where("trained").collect()]
    ml.train_models(ml.as_change(rows), enough, model_dir, depth, trees)
    publish_folder(spark, home_dir(spark, root, f"change-forecasters-{depth}"), model_dir)
    return ml.compare_change_forecasts(rows, os.path.join(model_dir, "_held_out"), depth, trees)


def fit_network_forecasters(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Train and save a forecaster per network and target.
    Returns (written features, written training rows, forecasters)."""
    out = run_dir(spark, "network_models")
    features = write_table(Inputs(spark, root).features(), os.path.join(out, "features"))
    filled = tr.gap_fill(features)
    rows = write_table(ml.change_rows(tr.training_rows(filled), filled), os.path.join(out, "rows"))
    folder = os.path.join(out, "models")
    models = write_table(nm.train_network_models(rows), folder)
    publish_folder(spark, home_dir(spark, root, "network-forecasters"), folder)
    return features, rows, models


def train_network_forecasters(spark: SparkSession, root: str) -> DataFrame:
    """Train and save a forecaster per network and target, and return how forecasters held back from
    each network's later hours do on them beside a forecast of no change."""
    features, rows, models = fit_network_forecasters(spark, root)
    targets = F.explode(F.array(*map(F.lit, TARGETS))).alias("target")
    return nm.held_out_errors(rows, models, features.select("network_id").distinct().select("network_id", targets))


def network_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Current and six-hour forecast values per network and target by the networks' own forecasters,
    trained first if there are none."""
    folder = published_folder(spark, home_dir(spark, root, "network-forecasters"))
    if folder:
        features, models = Inputs(spark, root).features(), spark.read.parquet(folder)
    else:
        features, _, models = fit_network_forecasters(spark, root)
    return nm.network_forecasts(tr.scoring_inputs(features), models)


def saved_models(spark: SparkSession, root: str, depth: int = FOREST_DEPTH) -> str | None:
    """Folder of the forecasters that this or an earlier process last saved for ``root``."""
    return published_folder(spark, home_dir(spark, root, f"forecasters-{depth}"))


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importance per trained target and model input."""
    model_dir = saved_models(spark, root) or train(spark, root)[0]
    return ml.feature_importances(spark, ml.load_models(model_dir, TARGETS))


def top_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Three most important inputs per trained target."""
    return ml.top_drivers(feature_importances(spark, root))


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of each freshly trained forecaster and of its saved-and-reloaded copy
    on every network's scoring row."""
    model_dir, _, models = train(spark, root)
    inputs = tr.scoring_inputs(feature_store(spark, root).read().drop("day")).checkpoint()
    reloaded = ml.load_models(model_dir, tuple(models))
    fresh = ml.predict(models, inputs).withColumnRenamed("prediction", "pred_trained")
    again = ml.predict(reloaded, inputs).withColumnRenamed("prediction", "pred_reloaded")
    return fresh.join(again, ["network_id", "ts", "target"]).select("target", "network_id", "pred_trained",
                                                                     "pred_reloaded")


def forecasters_and_features(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """Folder of the saved forecasters, trained first if there are none, and the current features."""
    model_dir = saved_models(spark, root)
    if model_dir:
        return model_dir, Inputs(spark, root).features()
    return train(spark, root)[0], feature_store(spark, root).read().drop("day")


def forecast_now(spark: SparkSession, root: str) -> DataFrame:
    """Score every network's latest inputs with the saved forecasters, trained first if there are
    none; write one forecast document per network; return the forecast rows."""
    return publish_forecasts(spark, root, *forecasters_and_features(spark, root))


def publish_forecasts(spark: SparkSession, root: str, model_dir: str, features: DataFrame) -> DataFrame:
    """Score the latest inputs in ``features``, write the forecasts and their documents, and return the forecasts."""
    # One row per network: materialised once, then scored by every forecaster.
    inputs = tr.scoring_inputs(features).checkpoint()
    rows = rp.forecast_rows(inputs, ml.predict(ml.load_models(model_dir, TARGETS), inputs), Inputs(spark, root).sites)
    out = run_dir(spark, "forecasts")
    rows = write_table(rows, os.path.join(out, "table"))
    write_documents(rp.forecast_documents(rows), os.path.join(out, "documents"), "network_id")
    return rows


def forecast_ranges(spark: SparkSession, root: str, depth: int = FOREST_DEPTH, trees: int = FOREST_TREES) -> DataFrame:
    """Each forecast with the range that should hold the true value four times out of five, and the share
    of held-out labels that ranges made from earlier rows hold."""
    out = run_dir(spark, "forecast_ranges")
    model_dir, features = forecasters_and_features(spark, root)
    features = write_table(features, os.path.join(out, "features"))
    forecasts = publish_forecasts(spark, root, model_dir, features)
    filled = tr.gap_fill(features)
    rows = write_table(ml.change_rows(tr.training_rows(filled), filled), os.path.join(out, "rows"), ["target"])
    inputs = tr.scoring_inputs(features).checkpoint()
    is_fit, is_test = F.col("part") == "fit", F.col("part") == "test"
    counts = {r["target"]: r for r in rows.groupBy("target").agg(
        F.count_if(is_fit).alias("fit"), F.count_if(is_test).alias("test")).collect()}
    fitted = [t for t, r in counts.items() if r["fit"] >= MIN_TRAINING_ROWS and r["test"]]
    held_back = ml.train_models(rows.where(is_fit), fitted, os.path.join(out, "held_back"), depth, trees)
    parts = []
    for target, model in ml.load_models(model_dir, TARGETS).items():
        own = rows.where(F.col("target") == target)
        share = fr.coverage(held_back[target], own.where(is_fit), own.where(is_test)) if target in held_back else None
        parts.append(fr.ranges(model, fr.leaf_labels(model, own), inputs).select(
            "network_id", F.lit(target).alias("target"), round_half_away(F.col("low"), 2).alias("low_value"),
            round_half_away(F.col("high"), 2).alias("high_value"),
            F.lit(counts[target]["test"] if target in counts else 0).cast("bigint").alias("test_rows"),
            F.lit(share).cast("double").alias("coverage")))
    if not parts:
        return forecasts.select("network_id", "target", "valid_at", "projected_value", *[
            F.lit(None).cast(kind).alias(c) for c, kind in (
                ("low_value", "double"), ("high_value", "double"), ("test_rows", "bigint"), ("coverage", "double"))])
    return forecasts.select("network_id", "target", "valid_at", "projected_value").join(
        reduce(DataFrame.unionByName, parts), ["network_id", "target"]).select(
        "network_id", "target", "valid_at", "projected_value", "low_value", "high_value", "test_rows", "coverage")


def forecast_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested forecast document per network."""
    return rp.forecast_documents(forecast_now(spark, root))


def dashboard_cards(spark: SparkSession, root: str) -> DataFrame:
    """Display cards from the forecasts."""
    return rp.dashboard_cards(forecast_now(spark, root), Inputs(spark, root).sites)


def hourly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One refresh cycle (collect, features, train, forecast); returns its step log."""
    from hydroflux.plans.refresh import refresh_once

    return refresh_once(spark, root, run_dir(spark, "refresh"))
