"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroflux.llm.frames import checkpointed

#: Edges per task. A small graph then takes few tasks, and its steps leave few small files on disk.
TASK_EDGES = 200_000


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    inner = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return inner.union(least.select("a", F.col("m").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node but the roots.

    ``edges`` has two bigint columns ``a`` and ``b``; direction, loops and repeats don't matter.
    Each step is checkpointed, and the number of steps grows with the logarithm of the graph.
    """
    edges = checkpointed(edges.where("a <> b").distinct())
    seen = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        tasks = math.ceil(state[0] / TASK_EDGES)
        edges = _large_star(edges.coalesce(tasks)).coalesce(tasks).distinct().coalesce(tasks)
        edges = checkpointed(_small_star(edges).coalesce(tasks).distinct().coalesce(tasks))
