"""hydroflux: river-gauge and rainfall analytics on Spark DataFrames.

Landed gauge readings, rain downloads, rain forecasts and rating-curve files go in;
hourly feature tables, stage-to-flow ratings, trained forecasters and published
forecasts come out. Every job is a lazy DataFrame plan keyed by network or site, so
the same code runs on one laptop core or a thousand executors.
"""

__all__ = ["config"]
