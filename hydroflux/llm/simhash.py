"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

Fingerprints that differ in few bits agree on at least one block of bits, so only those that
share a block are compared. Within such a bucket 64 fingerprints form a tile stored as 64 bit
planes: one word holds the same bit of all of them. A fingerprint is compared with a whole
tile at once; carry-save counters add up the differing bits of 64 distances, and tile pairs
are abandoned once every distance exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroflux.llm.components import components
from hydroflux.llm.frames import materialised, packed, table, text_key, text_of, unpacked

SHINGLE = 4
RADIUS = 4
SEED = 42

#: Mean number of fingerprints in a bucket above which more and finer blocks are used.
BUCKET = 4096
#: Larger buckets are cut into chunks, and every pair of chunks becomes a bucket of its own.
CHUNK = 20_000
#: Tile pairs compared in one go.
_BATCH = 256


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = max(1, len(words) - shingle + 1)
    starts, stops = (ends - lengths)[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 65536):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at : at + 65536], stops[at : at + 65536])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text_key`` and the signed bigint ``fingerprint`` of every row."""
    df = docs.select(F.col(doc_id).alias("doc_id"), text_key(text_of(text)).alias("text_key"), text_of(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(prints.view(np.int64))], ["doc_id", "text_key", "fingerprint"])

    return df.mapInArrow(run, f"doc_id {df.schema['doc_id'].dataType.simpleString()}, text_key bigint, fingerprint bigint")


def blocks(n: int, radius: int = RADIUS) -> list[list[tuple[int, int]]]:
    """Sets of bit ranges (start, width) such that close fingerprints agree on one set wholly.

    Of radius + r blocks, r are untouched by ``radius`` differing bits. r grows with the number
    of fingerprints so that buckets stay near ``BUCKET``.
    """
    r = 1
    while n / 2 ** (64 * r / (radius + r)) > BUCKET and r < 8:
        r += 1
    cuts = [round(64 * i / (radius + r)) for i in range(radius + r + 1)]
    return [list(c) for c in combinations([(a, b - a) for a, b in zip(cuts, cuts[1:])], r)]


def _planes(tiles: np.ndarray) -> np.ndarray:
    """Turn tiles of 64 fingerprints into 64 bit planes each."""
    bits = np.unpackbits(np.ascontiguousarray(tiles).view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    return np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little").reshape(-1, 64, 8).copy().view("<u8")[..., 0]


def close_pairs(queries: np.ndarray, planes: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For tile pairs, one word per query whose bits mark the fingerprints within the radius.

    ``queries`` is (pairs, 64) fingerprints, ``planes`` (pairs, 64) bit planes of the other tile.
    """
    out = np.zeros(queries.shape, np.uint64)
    live = np.arange(len(queries))
    counters = [np.zeros(queries.shape, np.uint64) for _ in range(max(1, (radius + 1).bit_length()))]
    beyond = np.zeros(queries.shape, np.uint64)
    for p in range(64):
        one = np.uint64(0) - ((queries >> np.uint64(p)) & np.uint64(1))
        carry = planes[:, p, None] ^ one
        for c in counters:
            both = c & carry
            c ^= carry
            carry = both
        beyond |= carry
        if p % 8 == 7:
            over = beyond | _exceeds(counters, radius)
            keep = (over != np.uint64(2**64 - 1)).any(axis=1)
            if not keep.all():
                live, queries, planes, beyond = live[keep], queries[keep], planes[keep], beyond[keep]
                counters = [c[keep] for c in counters]
                if not len(live):
                    return out
    out[live] = ~(beyond | _exceeds(counters, radius))
    return out


def _exceeds(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits whose vertical counter is above the radius."""
    above = np.zeros_like(counters[0])
    equal = ~above
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            above |= equal & counters[k]
            equal &= ~counters[k]
    return above


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked places the smaller label, until all links agree."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label[:] = up


def links(bucket: np.ndarray, prints: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all close fingerprints of equal buckets; rows are sorted by bucket."""
    heads = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[heads, len(bucket)])
    heads, sizes = heads[sizes > 1], sizes[sizes > 1]
    label = np.arange(len(prints))
    if not len(heads):
        return prints[:0], prints[:0]
    tiles = -(-sizes // 64)
    first = np.cumsum(tiles) - tiles
    place = np.repeat(heads - 64 * first, tiles) + 64 * np.arange(tiles.sum())
    held = np.minimum(64, np.repeat(heads + sizes, tiles) - place)
    rows = place[:, None] + np.minimum(np.arange(64), held[:, None] - 1)
    planes = _planes(prints[rows])
    valid = np.uint64(2**64 - 1) >> (64 - held).astype(np.uint64)

    def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        small = first[tiles == 1]
        for at in range(0, len(small), _BATCH):
            yield small[at : at + _BATCH], small[at : at + _BATCH]
        for start, n in zip(first[tiles > 1].tolist(), tiles[tiles > 1].tolist()):
            for i in range(n):
                others = np.arange(start + i, start + n)
                for at in range(0, len(others), _BATCH):
                    yield np.full(len(others[at : at + _BATCH]), start + i), others[at : at + _BATCH]

    for left, right in pairs():
        near = close_pairs(prints[rows[left]], planes[right], radius) & valid[right][:, None]
        near[np.arange(64) >= held[left][:, None]] = 0
        k, query = np.nonzero(near)
        if len(k):
            marks = np.unpackbits(near[k, query].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            hit, other = np.nonzero(marks)
            _joined(label, rows[left[k[hit]], query[hit]], rows[right[k[hit]], other])
    moved = np.flatnonzero(label != np.arange(len(label)))
    return prints[moved], prints[label[moved]]


def close_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within the radius of one another."""
    bits = F.col("fingerprint")

    def block(start: int, width: int):
        return F.shiftrightunsigned(bits, start).bitwiseAND(F.lit((1 << width) - 1))

    keys = [F.xxhash64(F.lit(i), *(block(a, w) for a, w in ranges)) for i, ranges in enumerate(blocks(prints.count(), radius))]
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    large = keyed.groupBy("bucket").count().where(F.col("count") > CHUNK)
    chunks = large.select("bucket", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    own = F.pmod(F.hash("fingerprint"), F.col("chunks"))
    other = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda o: F.xxhash64("bucket", F.least(own, o), F.greatest(own, o)))
    keyed = keyed.join(chunks, "bucket", "left").select(
        "fingerprint", F.explode(F.when(F.col("chunks").isNull(), F.array("bucket")).otherwise(other)).alias("bucket")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def compare(rows: np.ndarray) -> pa.RecordBatch:
            a, b = links(rows[0], rows[1].view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            held.append(np.stack([batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]))
            if sum(h.shape[1] for h in held) >= CHUNK:
                rows = np.concatenate(held, axis=1)
                cut = int(np.searchsorted(rows[0], rows[0, -1]))
                held = [rows[:, cut:]]
                if cut:
                    yield compare(rows[:, :cut])
        if held:
            yield compare(np.concatenate(held, axis=1))

    return keyed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text_key``, ``fingerprint`` and ``first`` (the group's smallest document) per row.

    Groups join documents over chains of fingerprints within the radius. ``first`` is a struct of
    ``missing`` (whether the id is null; such rows come last), ``doc_id`` and ``text_key``. Null
    and empty texts have fingerprint 0. Repeated rows stay.
    """
    prints = materialised(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    own = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")
    distinct = prints.groupBy("fingerprint").agg(F.min(own).alias("first"))
    joined = components(close_links(prints.select("fingerprint").distinct(), radius))
    rooted = distinct.join(joined, distinct["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    named = rooted.select("fingerprint", "root").join(firsts, "root").select("fingerprint", "first")
    return prints.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "first")


def one_per_group(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, columns unchanged."""
    kept = near_duplicate_groups(docs, shingle, radius).select("first.*").distinct()
    df = packed(docs, own_id=docs["doc_id"], own_key=text_key(text_of(docs["text"]))).dropDuplicates(["own_id", "own_key"])
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_key") == F.col("text_key"))
    return unpacked(df.join(kept, same, "left_semi"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    df = near_duplicate_groups(table(spark, root, "documents"))
    hexed = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return df.select("doc_id", hexed.alias("fingerprint"), F.col("first.doc_id").alias("component_id"))
