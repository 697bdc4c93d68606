"""Row-offset features of series too long for one task.

By default a network's hours are one window partition. With ``spark.hydroflux.series.chunkRows`` set,
series are cut into chunks of that many rows instead. Each chunk also gets the rows before and after it
that its features reach, and fills start from the last value of the chunks before, so results are the
same for any chunk length while every task holds a bounded part of a network.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

#: Rows are first numbered within periods of this many days.
PERIOD_DAYS = 90


def chunk_rows(spark: SparkSession) -> int | None:
    """The chunk length in force; None for whole series."""
    rows = spark.conf.get("spark.hydroflux.series.chunkRows", None)
    return int(rows) if rows else None


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with each row's ``_place`` in its network, from 0 in order of time.

    Rows are numbered per period, and a network's periods are counted up: no task holds a whole series.
    ``df`` is evaluated twice, so pass a written table.
    """
    period = F.floor(F.datediff("ts", F.lit("1970-01-01").cast("date")) / PERIOD_DAYS)
    rows = df.withColumn("_period", period)
    ahead = Window.partitionBy("network_id").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("network_id", "_period").agg(F.count("*").alias("_rows")).select(
        "network_id", "_period", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("network_id", "_period").orderBy("ts"))
    joined = rows.withColumn("_within", within).join(starts, ["network_id", "_period"])
    return joined.withColumn("_place", F.col("_start") + F.col("_within") - 1).drop("_period", "_start", "_within")


def grid_place() -> Column:
    """Place of a row in a dense hourly grid, where every hour has a row."""
    return F.datediff("ts", F.lit("1970-01-01").cast("date")) * 24 + F.hour("ts")


def over_rows(df: DataFrame, columns: Callable[[WindowSpec], list[Column]], before: int = 0, after: int = 0,
              place: Column | None = None) -> DataFrame:
    """``df`` with the window ``columns`` of each network in order of time.

    They may reach ``before`` rows back and ``after`` rows ahead. ``place`` numbers each network's rows
    without gaps, where such a column exists; otherwise rows are counted.
    """
    rows = chunk_rows(df.sparkSession)
    if rows is None:
        return df.select("*", *columns(Window.partitionBy("network_id").orderBy("ts")))
    placed = numbered(df) if place is None else df.withColumn("_place", place)
    reached = F.sequence(F.floor((F.col("_place") - after) / rows), F.floor((F.col("_place") + before) / rows))
    spread = placed.select("*", F.explode(reached).alias("_chunk"))
    found = spread.select("*", *columns(Window.partitionBy("network_id", "_chunk").orderBy("ts")))
    return found.where(F.col("_chunk") == F.floor(F.col("_place") / rows)).drop("_place", "_chunk")


def filled(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with each column's last value carried forward and leading gaps filled backward, per network.

    Filling backward reverses the sort instead of using an unbounded-following frame, so each fill stays
    one linear pass.
    """
    rows = chunk_rows(df.sparkSession)
    chunked = df.withColumn("_chunk", F.lit(0)) if rows is None else numbered(df).withColumn(
        "_chunk", F.floor(F.col("_place") / rows)).drop("_place")
    series = Window.partitionBy("network_id", "_chunk")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    forward, backward = series.orderBy("ts").rowsBetween(*so_far), series.orderBy(F.col("ts").desc()).rowsBetween(*so_far)
    out = chunked.select(
        "network_id", "ts", "_chunk",
        *[F.last(c, ignorenulls=True).over(forward).alias(f"_f_{c}") for c in columns],
        *[F.last(c, ignorenulls=True).over(backward).alias(f"_b_{c}") for c in columns])
    if rows is None:
        return out.select("network_id", "ts", *[F.coalesce(f"_f_{c}", f"_b_{c}").alias(c) for c in columns])
    known = {c: F.when(F.col(c).isNotNull(), F.col("ts")) for c in columns}
    ends = chunked.groupBy("network_id", "_chunk").agg(
        *[F.max_by(c, known[c]).alias(f"_last_{c}") for c in columns], *[F.min_by(c, known[c]).alias(f"_first_{c}") for c in columns])
    order = Window.partitionBy("network_id").orderBy("_chunk")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    carried = ends.select(
        "network_id", "_chunk",
        *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_before_{c}") for c in columns],
        *[F.first(f"_first_{c}", ignorenulls=True).over(later).alias(f"_after_{c}") for c in columns])
    return out.join(carried, ["network_id", "_chunk"]).select(
        "network_id", "ts", *[F.coalesce(f"_f_{c}", f"_before_{c}", f"_b_{c}", f"_after_{c}").alias(c) for c in columns])
