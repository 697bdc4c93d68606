"""Shared intermediate plans of one dataset folder.

Every attribute is a lazy DataFrame built from the landed tables; jobs combine them and
Spark plans each job as one query, pruning whatever a job does not use.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroflux.operators import features as feat
from hydroflux.operators import rain as rn
from hydroflux.operators import rating as rt
from hydroflux.operators.readings import labelled_readings
from hydroflux.operators.timeseries import collect_gauges
from hydroflux.session import reading_span
from hydroflux.sources import payloads as pl
from hydroflux.sources.files import read_input


class Inputs:
    """Landed tables and derived plans of the dataset folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.span = reading_span(spark)

    def table(self, name: str, required: bool = True) -> DataFrame:
        return read_input(self.spark, self.root, name, required)

    @cached_property
    def networks(self) -> DataFrame:
        return self.table("networks")

    @cached_property
    def sites(self) -> DataFrame:
        return self.table("gauge_sites")

    @cached_property
    def rain_sites(self) -> DataFrame:
        return self.table("rain_sites", required=False)

    @cached_property
    def readings(self) -> DataFrame:
        return self.table("gauge_readings")

    @cached_property
    def gauge_payloads(self) -> DataFrame:
        return self.table("gauge_payloads")

    @cached_property
    def rain_payloads(self) -> DataFrame:
        return self.table("rain_payloads", required=False)

    @cached_property
    def forecast_payloads(self) -> DataFrame:
        return self.table("forecast_payloads")

    @cached_property
    def rating_files(self) -> DataFrame:
        return self.table("rating_params")

    @cached_property
    def official(self) -> DataFrame:
        return self.table("official_ratings")

    def recent_gauges(self, days: int = 5, as_of: datetime | None = None) -> DataFrame:
        """Wide gauge table at exact instants over each network's trailing ``days``.

        The earliest window start is found first, so that only readings from then on are read.
        """
        if as_of is not None:
            end = F.lit(as_of).cast("timestamp")
        else:
            latest = self.labelled.groupBy("network_id").agg(F.max("instant").alias("latest"))
            micros = latest.agg(F.unix_micros(F.min("latest"))).first()[0]
            end = F.timestamp_micros(F.lit(micros or 0))
        recent = self.readings.where(F.col("ts") >= end - F.make_dt_interval(F.lit(days)))
        return collect_gauges(labelled_readings(recent, self.sites, *self.span), days, as_of)

    # Derived plans.
    @cached_property
    def labelled(self) -> DataFrame:
        return labelled_readings(self.readings, self.sites, *self.span)

    @cached_property
    def gauges(self) -> DataFrame:
        return feat.gauge_grid(self.labelled)

    @cached_property
    def params(self) -> DataFrame:
        return rt.effective_rating_params(self.sites, self.rating_files)

    @cached_property
    def profile(self) -> DataFrame:
        return feat.network_profile(self.sites, self.networks, self.params)

    @cached_property
    def forecast_hourly(self) -> DataFrame:
        return rn.hourly_forecast_rain(pl.decode_rain_forecast(self.forecast_payloads))

    @cached_property
    def rain_hourly(self) -> DataFrame:
        return rn.hourly_rain(pl.decode_hourly_rain(self.rain_payloads), self.rain_sites)

    @cached_property
    def rain_on_labels(self) -> DataFrame:
        return feat.observed_rain_on_labels(self.rain_hourly)

    @cached_property
    def rain_on_utc(self) -> DataFrame:
        return feat.observed_rain_on_utc(rn.rain_utc_alignment(self.rain_payloads, self.networks, self.rain_sites))

    def feature_grid(self, utc_rain: bool = False) -> DataFrame:
        rain = self.rain_on_utc if utc_rain else self.rain_on_labels
        return feat.feature_grid(self.gauges, self.forecast_hourly, rain, self.profile)

    def features(self, utc_rain: bool = False) -> DataFrame:
        return feat.drop_unobserved(self.feature_grid(utc_rain))
