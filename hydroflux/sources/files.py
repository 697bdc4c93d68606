"""File sinks and sources: headed CSV with explicit schemas, JSON documents, parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydroflux.session import table_path
from hydroflux.sources.tables import SCHEMAS

# Timestamps keep microseconds; empty cells are nulls.
CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "",
    "emptyValue": "",
}


def write_series_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headed CSV."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_series_csv(spark: SparkSession, path: str, schema: T.StructType, required: bool = True) -> DataFrame:
    """Read headed CSV with an explicit schema. A missing required path is an error; a
    missing optional one reads as an empty table with the schema."""
    try:
        return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    except AnalysisException as err:
        if required or "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_input(spark: SparkSession, root: str, name: str, required: bool = True) -> DataFrame:
    """Read a landed parquet table with its declared schema; a missing optional table
    reads as empty."""
    schema = SCHEMAS[name]
    try:
        return spark.read.schema(schema).parquet(table_path(root, name))
    except AnalysisException as err:
        if required or "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def write_documents(docs: DataFrame, path: str, key: str, column: str = "doc") -> None:
    """Overwrite ``path`` with one JSON document per line, in a folder ``key=value`` per owner."""
    docs.select(key, column).write.mode("overwrite").partitionBy(key).text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a parquet table and return it read back (the written table cuts lineage)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_folder(spark: SparkSession, log: str, folder: str) -> None:
    """Make a complete ``folder`` the one that :func:`published_folder` finds in ``log``."""
    row = spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(folder).alias("folder"))
    row.coalesce(1).write.mode("append").parquet(log)


def published_folder(spark: SparkSession, log: str) -> str | None:
    """The folder last published to ``log`` by this or any earlier process; None before the first."""
    try:
        rows = spark.read.schema("published_at timestamp, folder string").parquet(log)
        return rows.agg(F.max_by("folder", "published_at")).first()[0]
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
