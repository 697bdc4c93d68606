"""Mix sources to target weights by cutting each source at its exact word budget.

Documents get a random key hashed from what they are, and stand in key order within their
source. Prefix sums of their sizes are computed per key range and joined up, so no source is
sorted in one place. Whole passes over a source are counted first; the rest of its budget is
cut from the front of the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroflux.llm.frames import WORD, materialised, table, text_of

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
#: Key ranges per source, as a power of two.
_RANGE_BITS = 14


def budgets(sizes: dict[str | None, int], weights=WEIGHTS, share: float = SHARE, epochs: float = MAX_EPOCHS) -> dict[str | None, float]:
    """Words to take per source: ``share`` of all words by weight, at most ``epochs`` times its size.

    Weights repeat over the sources in code-point order, null last. What a capped source can't
    give goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), dict.fromkeys(order, 0.0)
    while open_:
        unit = max(0.0, left) / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > epochs * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in open_}
        for s in sorted(full, key=order.index):
            target[s] = epochs * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def mix(sized: DataFrame, seed: int = 7, max_sources: int = 100_000, **how) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows of ``doc_id``, ``source`` and ``size``.

    ``taken`` counts the words the mix takes of a document, repeats included; the document at
    the cut gives only its first words, so a source meets its budget to the word. Other columns
    of ``sized`` are kept unless they have one of these names. Repeated rows count each. The
    per-source budgets pass through the driver; more than ``max_sources`` sources is an error.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(max_sources + 1).collect()
    if len(totals) > max_sources:
        raise ValueError(f"more than {max_sources} sources; group them first")
    sizes = {r["source"]: r["size"] or 0 for r in totals}
    plan = [(s, sizes[s], t, int(t // sizes[s]) if sizes[s] else 0) for s, t in budgets(sizes, **how).items()]
    plan = [(_named(s), n, t, e, round(t - e * n)) for s, n, t, e in plan]
    sources = sized.sparkSession.createDataFrame(plan, "part string, source_size bigint, target double, passes bigint, rest bigint")

    sized = sized.drop("source_size", "target", "taken")
    kept = sized.columns
    part = F.when(F.col("source").isNull(), _named(None)).otherwise(F.concat(F.lit(_named("")), "source"))
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    df = sized.select(F.struct(*kept).alias("row"), part.alias("part"), F.col("size").alias("n"), key.alias("key"))
    df = df.withColumn("range", F.shiftright("key", 64 - _RANGE_BITS))
    before = Window.partitionBy("part").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy("part", "range").agg(F.sum("n").alias("n"))
    starts = starts.select("part", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("part", "range").orderBy("key", "row.doc_id", "n").rowsBetween(Window.unboundedPreceding, -1)
    df = df.join(starts, ["part", "range"]).withColumn("start", F.col("start") + F.coalesce(F.sum("n").over(within), F.lit(0)))
    df = df.join(F.broadcast(sources), "part")
    cut = F.greatest(F.lit(0), F.least(F.col("n"), F.col("rest") - F.col("start")))
    taken = (F.col("n") * F.col("passes") + cut).cast("long").alias("taken")
    return df.select(*(F.col("row").getField(c).alias(c) for c in kept), "source_size", "target", taken)


def _named(source: str | None) -> str:
    """A text that is never null and differs for every source, null included."""
    return "" if source is None else "=" + source


def sized_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words of the text (null: none)."""
    return docs.withColumn("size", F.regexp_count(text_of("text"), F.lit(WORD)).cast("long"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes at least a word of, with their columns and ``taken``.

    ``taken`` over ``size`` says how often a text is repeated; a fraction means its first words.
    """
    return mix(materialised(sized_documents(docs), "sized")).where("taken > 0")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words to take of every document so that the sources meet their target weights."""
    sized = sized_documents(table(spark, root, "documents")).select("doc_id", "source", "size")
    return mix(materialised(sized, "sizes")).select("doc_id", "size", "source_size", "target", "taken")
