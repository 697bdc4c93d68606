"""Comparing the rows of a group with one another in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dealt(df: DataFrame, key: str, member: str, weight: Column, limit: int) -> DataFrame:
    """``df`` with a new bigint column ``block`` in which any two rows of a group meet.

    A group whose weights add up to at most ``limit`` is one block. A larger group is dealt into
    chunks by ``member``, and every pair of chunks becomes a block, so no task holds the whole group.
    """
    large = df.groupBy(key).agg(F.sum(weight).alias("weight")).where(F.col("weight") > limit)
    chunks = large.select(key, F.ceil(F.col("weight") / limit).cast("int").alias("chunks"))
    own = F.pmod(F.hash(F.lit("chunk"), member), F.col("chunks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda o: F.xxhash64(key, F.least(own, o), F.greatest(own, o)))
    blocks = F.when(F.col("chunks").isNull(), F.array(F.xxhash64(key))).otherwise(pairs)
    return df.join(chunks, key, "left").withColumn("block", F.explode(blocks)).drop("chunks")


def in_blocks(df: DataFrame, key: str, member: str, weight: Column, limit: int) -> DataFrame:
    """``df`` dealt into blocks (see :func:`dealt`), with the rows of each block together."""
    return together(dealt(df, key, member, weight, limit))


def together(df: DataFrame) -> DataFrame:
    """``df`` sorted by its column ``block``, each block within one partition."""
    return df.repartition("block").sortWithinPartitions("block")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole blocks, in order, each with the places where its blocks start and end."""
    held: list[pa.RecordBatch] = []

    def joined() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        block = table["block"].to_numpy()
        return table, np.r_[0, np.flatnonzero(block[1:] != block[:-1]) + 1, len(block)]

    for batch in batches:
        if not batch.num_rows:
            continue
        if held and held[-1]["block"][-1] != batch["block"][-1]:
            cut = int(np.argmax(batch["block"].to_numpy() != held[-1]["block"][-1].as_py()))
            held.append(batch.slice(0, cut))
            yield joined()
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield joined()
