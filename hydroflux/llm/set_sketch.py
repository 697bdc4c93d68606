"""Near-duplicate documents by the Jaccard similarity of their word shingles, found with SetSketch registers.

A register keeps the smallest of one random value per shingle, rounded down to a power of ``BASE``.
Registers of two sets merge by their maximum, and they agree about as often as the sets overlap.
Sets that agree on a band of registers meet; their similarity is estimated by maximum likelihood
from how many registers are above, below and equal, and links that stay plausible are confirmed on
the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroflux.llm.blocks import dealt, in_blocks, together, whole_blocks
from hydroflux.llm.components import components
from hydroflux.llm.frames import materialised, small_or_plain, table, text_key, text_of

SHINGLE = 2
#: Sets link from this percentage of shared shingles.
SIMILARITY = 80
#: Sets at the limit agree on none of the bands with a probability of 5e-7.
BANDS, BAND = 48, 6
REGISTERS = BANDS * BAND
#: Base of the register scale and rate of the exponential values; registers then fit 16 bits.
BASE, RATE = 1.001, 20.0
#: Estimates this far below the limit (six standard errors) rule a link out.
MARGIN = 6 * (0.16 / REGISTERS) ** 0.5

#: Larger buckets (in sets) and families (in shingles) are compared in pairs of chunks.
BUCKET_SETS, FAMILY_SHINGLES = 20_000, 2_000_000

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2**64, REGISTERS, np.uint64) | np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**64, REGISTERS, np.uint64)
#: Shingles hashed in one go, so that they stay in the processor's cache.
_STEP = 16_384


def shingles(text: str, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; one for the whole text if it has fewer words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(shingle, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers (sets, REGISTERS) of non-empty shingle sets."""
    least = np.full((REGISTERS, len(sets)), 2**64 - 1, np.uint64)
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets)])
    for at in range(0, len(flat), _STEP):
        part = flat[at : at + _STEP]
        first, last = np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts, at + len(part))
        cuts = np.maximum(starts[first:last] - at, 0)
        for k in range(REGISTERS):
            found = np.minimum.reduceat(part * _FACTORS[k] + _SHIFTS[k], cuts)
            np.minimum(least[k, first:last], found, out=least[k, first:last])
    values = -np.log1p(-(least.T.astype(np.float64) + 0.5) / 2.0**64 * (1 - 2**-53)) / RATE
    return np.clip(np.floor(1 - np.log(values) / np.log(BASE)), 0, 65535).astype(np.uint16)


def joint_estimate(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of one set with others, from registers and set sizes.

    With a base near 1 a register of the first set is above, below or equal with probabilities
    u - vJ, v - uJ and J, where u and v are the sets' shares of both sizes.
    """
    above, below = (one > others).sum(axis=1), (one < others).sum(axis=1)
    equal = one.shape[-1] - above - below
    u = size / (size + sizes)
    v = 1 - u
    a, b = u * u * (equal + below), v * v * (equal + above)
    return (a + b - np.sqrt((a - b) ** 2 + 4 * above * below * (u * v) ** 2)) / (2 * one.shape[-1] * u * v)


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all places 0 to n - 1 that chains of near places connect.

    ``near(place, others)`` marks the others near to a place. A place once reached is not compared again
    with those already reached, so a group of alike places costs few comparisons.
    """
    left, queue = np.arange(n), []
    while len(left):
        if not queue:
            queue.append(int(left[0]))
            left = left[1:]
            continue
        place = queue.pop()
        reached = near(place, left)
        if reached.any():
            found = left[reached].tolist()
            queue += found
            left = left[~reached]
            yield from ((place, other) for other in found)


def _links(blocks: DataFrame, links_of: Callable[[pa.Table], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links between ``set_key`` values, found block by block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cuts in whole_blocks(batches):
            keys, ends = rows["set_key"].to_numpy(), []
            for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if stop - start > 1:
                    ends += [(start + a, start + b) for a, b in links_of(rows.slice(start, stop - start))]
            a, b = np.array(ends, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(keys[a]), pa.array(keys[b])], ["a", "b"])

    return blocks.mapInArrow(run, "a bigint, b bigint").distinct()


def _binary_rows(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), dtype) for v in column]


def _plausible_links(rows: pa.Table) -> Iterator[tuple[int, int]]:
    """Links between sets of one bucket whose estimated similarity doesn't rule them out."""
    held, sizes = np.stack(_binary_rows(rows["registers"], np.uint16)), rows["n_shingles"].to_numpy()
    limit = SIMILARITY / 100 - MARGIN
    return spanning_links(len(held), lambda place, others: joint_estimate(held[place], sizes[place], held[others], sizes[others]) >= limit)


def _true_links(rows: pa.Table) -> Iterator[tuple[int, int]]:
    """Links between sets of one family that share enough shingles."""
    sets = _binary_rows(rows["shingles"], np.uint64)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    mark = np.zeros(len(names), np.int32)
    kept: dict[str, np.ndarray] = {"others": np.arange(len(sets)), "flat": flat}

    def near(place: int, others: np.ndarray) -> np.ndarray:
        if 2 * len(others) < len(kept["others"]):
            kept.update(others=others, flat=np.concatenate([flat[starts[o] : starts[o] + sizes[o]] for o in others.tolist()]))
        own = flat[starts[place] : starts[place] + sizes[place]]
        mark[own] = 1
        at = sizes[kept["others"]]
        shared = np.add.reduceat(mark[kept["flat"]], np.cumsum(at) - at)[np.searchsorted(kept["others"], others)]
        mark[own] = 0
        return 100 * shared >= SIMILARITY * (sizes[place] + sizes[others] - shared)

    return spanning_links(len(sets), near)


def sketches(docs: DataFrame, shingle: int = SHINGLE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``set_key`` (hash of the set) and ``registers`` of every row.

    Texts without words have no shingle, and null key and registers.
    """
    df = docs.select(F.col(doc_id).alias("doc_id"), text_key(text_of(text)).alias("text_key"), text_of(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), shingle) for t in batch["text"]]
            full = [s for s in sets if len(s)]
            values = iter(registers(full) if full else [])
            digests = [hashlib.blake2b(s, digest_size=8).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], batch["text_key"], pa.array(map(len, sets), pa.int64()),
                    pa.array([d and int.from_bytes(d, "little", signed=True) for d in digests], pa.int64()),
                    pa.array([next(values).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "text_key", "n_shingles", "set_key", "registers"],
            )

    kind = df.schema["doc_id"].dataType.simpleString()
    return df.mapInArrow(run, f"doc_id {kind}, text_key bigint, n_shingles bigint, set_key bigint, registers binary")


def plausible_links(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets that share a band and may be similar enough.

    Registers join the sets' keys last, so that a copy for each block is shuffled only once.
    """
    width = 2 * BAND
    bands = F.array(*(F.xxhash64(F.lit(k), F.substring("registers", 1 + k * width, width)) for k in range(BANDS)))
    keyed = sets.select("set_key", F.explode(bands).alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    blocks = dealt(keyed.join(shared, "bucket"), "bucket", "set_key", F.lit(1), BUCKET_SETS).select("block", "set_key")
    return _links(together(blocks.join(sets, "set_key")), _plausible_links)


def true_links(docs: DataFrame, families: DataFrame, shingle: int, doc_id: str, text: str) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets of a family with enough shared shingles.

    ``families`` names one document (``first_id``, ``first_key``) for each ``set_key``.
    """
    df = docs.select(F.col(doc_id).alias("own_id"), text_key(text_of(text)).alias("own_key"), text_of(text).alias("text"))
    same = F.col("own_id").eqNullSafe(F.col("first_id")) & (F.col("own_key") == F.col("first_key"))
    df = df.join(small_or_plain(families, 1_000_000), same).select("family", "set_key", "n_shingles", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingles(t.as_py(), shingle).tobytes() for t in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["family"], batch["set_key"], batch["n_shingles"], sets], ["family", "set_key", "n_shingles", "shingles"])

    sets = df.mapInArrow(run, "family bigint, set_key bigint, n_shingles bigint, shingles binary")
    return _links(in_blocks(sets, "family", "set_key", F.col("n_shingles"), FAMILY_SHINGLES), _true_links)


def similar_groups(docs: DataFrame, shingle: int = SHINGLE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``first`` (the group's smallest document) per row.

    Groups join documents over chains of links. ``first`` is a struct of ``missing`` (whether the id is
    null; such rows come last), ``doc_id`` and ``text_key``. Null texts and texts without words link
    with nothing and are their own ``first``. Repeated rows stay. Other columns are not read.
    """
    prints = materialised(sketches(docs, shingle, doc_id, text), "sketches")
    own = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")
    sets = prints.where("set_key is not null").groupBy("set_key").agg(
        F.min(own).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
    )
    sets = materialised(sets, "sets")
    families = components(plausible_links(sets.select("set_key", "n_shingles", "registers")))
    families = families.union(families.select("root", "root").distinct()).toDF("set_key", "family")
    named = sets.select("set_key", "n_shingles", F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key"))
    joined = components(true_links(docs, named.join(families, "set_key"), shingle, doc_id, text))
    rooted = sets.select("set_key", "first").join(joined, F.col("set_key") == F.col("node"), "left")
    rooted = rooted.select("set_key", "first", F.coalesce("root", "set_key").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    moved = rooted.select("set_key", "root").join(firsts, "root").select("set_key", "first")
    return prints.join(moved, "set_key", "left").select("doc_id", "text_key", "n_shingles", F.coalesce("first", own).alias("first"))


def document_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Number of shingles and near-duplicate group of every document; the first of each group is kept."""
    df = similar_groups(table(spark, root, "documents"))
    return df.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("doc_id") == F.col("first.doc_id")).alias("kept"))
