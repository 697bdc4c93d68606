"""From raw documents to a training mix, in five stages that each write what they keep.

Stages take the rows their predecessor kept: texts that fail the quality rules go, one document
of each near-duplicate group stays, passages that stand elsewhere are cut out, documents with
benchmark questions go, and the rest is mixed to the sources' target weights.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hydroflux.llm.decontaminate import clean_documents
from hydroflux.llm.frames import table
from hydroflux.llm.mixing import mixed_documents
from hydroflux.llm.quality_rules import good_documents
from hydroflux.llm.simhash import one_per_group
from hydroflux.llm.suffix_dedup import deduplicated_texts
from hydroflux.session import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents that fail a quality rule."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out passages of 100 bytes or more that stand earlier."""
    return deduplicated_texts(docs)


def benchmark_questions(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents that hold a benchmark question."""
    return clean_documents(docs, table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's share of words."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark questions", benchmark_questions),
    ("source mix", source_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    folder = run_dir(spark, "corpus")
    docs = table(spark, root, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"{number} {name}".replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
