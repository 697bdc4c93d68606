"""Stretches of text that repeat periodically, such as a sentence written over and over.

A run is a maximal stretch of words in which words one period apart are the same. Every run holds a
Lyndon word of the length of its period that no longer Lyndon word starts with, under the order of
words or under its reverse. Grouping suffixes from the greatest group down finds these longest
Lyndon words; each is then extended to both sides as far as the words keep its period.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydroflux.llm.frames import text_of

#: A run has this many words at least, and two periods.
SHORTEST = 12

#: Words of suspicious stretches worked through in one go.
_BATCH = 400_000


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Symbols are the numbers 0 to their maximum. Symbol 0 ends a string; its places have length 1.
    Groups of suffixes are taken from the greatest down. Members that follow one another are appended
    to the place before them, which moves to a new group just above its old one, the higher the more
    members it took. By the time a group is taken, its members' Lyndon words are complete.
    """
    n, top = len(symbols), max(symbols, default=0)
    length, group = [1] * n, list(symbols)
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for place, symbol in enumerate(symbols):
        members[symbol].append(place)
    below, above = list(range(-1, top)), list(range(1, top + 2))
    left, right = list(range(-1, n)), list(range(1, n + 1))
    group.append(-1)
    taken = top
    while taken > 0:
        moved: dict[tuple[int, int], list[int]] = {}
        for place in members[taken]:
            if group[place] != taken or group[left[place]] == taken:
                continue
            before, after, times = left[place], right[place], 1
            while group[after] == taken:
                after, times = right[after], times + 1
            left[after] = before
            if before >= 0:
                right[before] = after
                if group[before]:
                    length[before] += times * length[place]
                    moved.setdefault((times, group[before]), []).append(before)
        for (_, old), places in sorted(moved.items(), reverse=True):
            new = len(members)
            members.append(places)
            below.append(old)
            above.append(above[old])
            if above[old] < new:
                below[above[old]] = new
            above[old] = new
            for place in places:
                group[place] = new
        taken = below[taken]
    return length


class Extensions:
    """How far two places of a string agree to the right and to the left.

    Blocks of 1, 2, 4, … symbols are named so that equal blocks share a name.
    """

    def __init__(self, symbols: np.ndarray, longest: int):
        self.names = [np.unique(symbols, return_inverse=True)[1]]
        while 2 ** len(self.names) <= longest:
            last, width = self.names[-1], 2 ** (len(self.names) - 1)
            pairs = last[: len(last) - width].astype(np.int64) * len(symbols) + last[width:]
            self.names.append(np.unique(pairs[: max(0, len(symbols) - 2 * width + 1)], return_inverse=True)[1])

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols from ``a`` and ``b`` (the greater place) on."""
        a, b = a.copy(), b.copy()
        start = a.copy()
        for k in reversed(range(len(self.names))):
            names = self.names[k]
            inside = np.flatnonzero(b < len(names))
            same = inside[names[a[inside]] == names[b[inside]]]
            a[same] += 2**k
            b[same] += 2**k
        return a - start

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols before ``a`` (the smaller place) and ``b``."""
        a, b = a.copy(), b.copy()
        start = a.copy()
        for k in reversed(range(len(self.names))):
            names, width = self.names[k], 2**k
            inside = np.flatnonzero(a >= width)
            same = inside[names[a[inside] - width] == names[b[inside] - width]]
            a[same] -= width
            b[same] -= width
        return start - a


def find_runs(strings: list[list[bytes]], shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of some word lists: number of the list, start, length and period, sorted."""
    numbers: dict[bytes, int] = {}
    fresh = count(1)
    symbols: list[int] = []
    for words in strings:
        symbols += [numbers.get(w) or numbers.setdefault(w, next(fresh)) for w in words]
        symbols.append(0)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    heads = np.cumsum(sizes + 1) - sizes - 1
    flat = np.array(symbols, np.int64)
    ends = np.flatnonzero(flat == 0)
    reversed_order = np.where(flat > 0, len(numbers) + 1 - flat, 0).tolist()
    roots = []
    for order in (symbols, reversed_order):
        period = np.array(lyndon_lengths(order), np.int64)
        owner = np.searchsorted(ends, np.arange(len(flat)))
        roots.append(np.stack([np.arange(len(flat)), period, owner])[:, (flat > 0) & (2 * period <= sizes[owner])])
    place, period, owner = np.concatenate(roots, axis=1)
    apart = flat.copy()
    apart[ends] = len(numbers) + 1 + np.arange(len(ends))
    extensions = Extensions(apart, int(sizes.max(initial=1)))
    start = place - extensions.left(place, place + period)
    length = place + period + extensions.right(place, place + period) - start
    full = length >= np.maximum(shortest, 2 * period)
    found = np.unique(np.stack([owner, start - heads[owner], period, length])[:, full], axis=1)
    return found[0], found[1], found[3], found[2]


def suspicious(words: list[bytes], shortest: int = SHORTEST) -> list[tuple[int, int]]:
    """Stretches (start, stop) that hold every run: their words stand in word sequences found twice.

    At least half of the shortest run's words repeat one period later, so each of its words belongs
    to a sequence of that length that stands in the text twice. Sequences are told apart by hashes;
    a false match only makes a stretch longer.
    """
    size = -(-shortest // 2)
    if len(words) < shortest:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    mixed = np.zeros(len(words) - size + 1, np.int64)
    for k in range(size):
        mixed = mixed * np.int64(0x5851F42D4C957F2D) + hashes[k : k + len(mixed)]
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return []
    edges = np.zeros(len(words) + 1, np.int64)
    twice = np.union1d(order[1:][same], order[:-1][same])
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + size, -1)
    covered = np.r_[0, np.cumsum(edges[:-1]) > 0, 0]
    cuts = np.flatnonzero(np.diff(covered))
    return [(a, b) for a, b in cuts.reshape(-1, 2).tolist() if b - a >= shortest]


def _text_runs(texts: list[str], shortest: int) -> Iterator[tuple[int, str, np.ndarray]]:
    """Number of words, text without repeats, and runs (start, length, period) of each text."""
    words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    stretches = [(k, a, b) for k, w in enumerate(words) for a, b in suspicious(w, shortest)]
    found: list[list[np.ndarray]] = [[] for _ in texts]
    at = 0
    while at < len(stretches):
        stop, size = at, 0
        while stop < len(stretches) and (stop == at or size + stretches[stop][2] - stretches[stop][1] <= _BATCH):
            size += stretches[stop][2] - stretches[stop][1]
            stop += 1
        owner, *run = find_runs([words[k][a:b] for k, a, b in stretches[at:stop]], shortest)
        for o, start, length, period in zip(owner.tolist(), *(r.tolist() for r in run)):
            k, a, _ = stretches[at + o]
            found[k].append((a + start, length, period))
        at = stop
    for own, runs in zip(words, found):
        rows = np.array(runs, np.int64).reshape(-1, 3)
        if runs:
            edges = np.zeros(len(own) + 1, np.int64)
            np.add.at(edges, rows[:, 0] + rows[:, 2], 1)
            np.add.at(edges, rows[:, 0] + rows[:, 1], -1)
            kept = compress(own, (np.cumsum(edges[:-1]) == 0).tolist())
        else:
            kept = own
        yield len(own), b" ".join(kept).decode("utf-8", "surrogatepass"), rows


def word_runs(docs: DataFrame, shortest: int = SHORTEST, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every row.

    ``runs`` is an array of structs ``start`` (word number from 0), ``length`` and ``period``, sorted by
    start and period. ``collapsed`` is the text with one space between words, where only the first period
    of each run is left. Null and empty texts have no words and no runs. Repeated rows stay. Other columns
    are not read.
    """
    df = docs.select(F.col(doc_id).alias("doc_id"), text_of(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_text_runs(batch["text"].to_pylist(), shortest))
            flat = np.array(list(chain.from_iterable(r[2] for r in rows)), np.int64).reshape(-1, 3).T
            runs = pa.StructArray.from_arrays([pa.array(c) for c in flat], ["start", "length", "period"])
            offsets = pa.array(np.cumsum([0, *(len(r[2]) for r in rows)]), pa.int32())
            columns = [batch["doc_id"], pa.array([r[0] for r in rows], pa.int64()), pa.ListArray.from_arrays(offsets, runs), pa.array([r[1] for r in rows], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    kind = df.schema["doc_id"].dataType.simpleString()
    return df.mapInArrow(run, f"doc_id {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def longest_run(runs: Column) -> Column:
    """The longest run (the earliest, then that of the smallest period); null without runs."""
    ranked = F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    best = F.array_max(ranked)
    return F.when(best.isNotNull(), F.struct((-best["start"]).alias("start"), best["length"].alias("length"), (-best["period"]).alias("period")))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest run, and digests of all runs and of the collapsed text."""
    df = word_runs(docs).withColumn("longest", longest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return df.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
