"""Helpers shared by the corpus operators: clash-free columns, row keys, tables cut from their lineage."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroflux.session import run_dir, shared_dir, table_path

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a dataset folder."""
    return spark.read.parquet(table_path(root, name))


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """All columns of ``df`` inside one struct ``row``, and the given columns beside it.

    Working columns then never meet an input column of the same name.
    """
    return df.select(F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("row"), *(c.alias(n) for n, c in columns.items()))


def unpacked(df: DataFrame, *columns: Column | str, replace: tuple[str, ...] = ()) -> DataFrame:
    """Undo ``packed``: the input's columns (without those in ``replace``), then ``columns``."""
    names = [n for n in df.schema["row"].dataType.names if n.lower() not in {r.lower() for r in replace}]
    return df.select(*(F.col("row").getField(n).alias(n) for n in names), *columns)


def text_of(column: Column | str) -> Column:
    """The text, with null as empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column, pattern: str = WORD) -> Column:
    """All matches of a word pattern in reading order."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def computed_once(column: Column) -> Column:
    """A costly column that later filters read instead of computing it again for each mention.

    Spark pushes filters below a projection by repeating its expressions; it does not do so
    below a generator.
    """
    return F.explode_outer(F.array(column))


def text_key(text: Column) -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.xxhash64(text)


def materialised(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, safe from lost executors."""
    path = os.path.join(run_dir(df.sparkSession, name), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` cut from its lineage by a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small_or_plain(df: DataFrame, rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it small; otherwise Spark shuffles it."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
