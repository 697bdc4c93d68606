"""Remove every passage of 100 bytes or more that already stands earlier in the corpus.

Equal strings of that length contain the same smallest 32-byte hash, their anchor, so a text
falls into segments: runs of start positions with one anchor. Only segments with equal anchors
can hold equal strings, and copies of a whole segment are found by its hash. Where an anchor
stands in differing surroundings, the segments' Burrows-Wheeler transforms are merged: the
interleave of the single transforms is refined step by step, and the step at which two
suffixes part tells the length of their common prefix. No suffixes are sorted again, and those
still together after 100 steps start repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroflux.llm.frames import materialised, packed, table, text_key, text_of, unpacked

LENGTH = 100
_GRAM = 32
_CHUNK = 1 << 17
_PLACE = np.uint64(_CHUNK * 2 - 1)
#: Bytes of segments whose transforms are merged in one go.
_MERGE = 1 << 17
#: Anchors with more different surroundings than one merge can hold are compared string by string.
_MANY = 20_000
#: A string of 100 bytes around an anchor holds one of the 83-byte strings that begin 0, 17, 34, 51
#: or 68 bytes before the anchor.
_STEP = 17

#: Bytes by which a step refines the interleave.
_CHARS = 5

_rng = np.random.default_rng(20240229)
_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWER = np.multiply.accumulate(np.r_[np.uint64(1), np.full(2 * _CHUNK, _BASE, np.uint64)])
_INVERSE = np.multiply.accumulate(np.r_[np.uint64(1), np.full(2 * _CHUNK, pow(_BASE, -1, 2**64), np.uint64)])


def _hashes(data: np.ndarray) -> np.ndarray:
    """A mixed rolling hash of every 32-byte string."""
    sums = np.cumsum(np.r_[np.uint64(0), _CODE[data] * _POWER[: len(data)]])
    out = (sums[_GRAM:] - sums[:-_GRAM]) * _INVERSE[: len(data) - _GRAM + 1]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out


def segments(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, first start, number of starts and place of the anchor in each segment.

    ``data`` holds the bytes of several texts one after another, ``ends`` where each ends. A
    start counts if its 100 bytes lie within one text.
    """
    width = LENGTH - _GRAM + 1
    for at in range(0, len(data) - LENGTH + 1, _CHUNK):
        part = data[at : at + _CHUNK + LENGTH - 1]
        starts = len(part) - LENGTH + 1
        hashes = _hashes(part)
        least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        place = (least[:starts] & _PLACE).astype(np.int64)
        low, high = np.searchsorted(ends, [at, at + len(part)], "right")
        valid = np.ones(starts + 1, bool)
        for end in (ends[low : high + 1] - at).tolist():
            valid[max(0, end - LENGTH + 1) : max(0, end)] = False
        valid[starts:] = False
        cut = np.r_[True, place[1:] != place[:-1], True] | np.r_[True, valid[1:] != valid[:-1]]
        edges = np.flatnonzero(cut)
        first, count = edges[:-1], np.diff(edges)
        real = valid[first]
        first, count = first[real], count[real]
        yield hashes[place[first]], first + at, count, place[first] - first


_PLACED = "anchor bigint, content bigint, doc_id {}, text_key bigint, start int, n int, inside int"


def _texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).alias("doc_id"), text_key(text_of(text)).alias("text_key"), text_of(text).cast("binary").alias("bytes"))


def _segment_rows(texts: DataFrame) -> DataFrame:
    """A row for each segment: its anchor, a hash of its bytes, and where it stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["bytes"]
            bounds = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset).astype(np.int64)
            if bounds[-1] == bounds[0]:
                continue
            whole = memoryview(column.buffers()[2])[bounds[0] : bounds[-1]]
            bounds -= bounds[0]
            for anchor, start, n, inside in segments(np.frombuffer(whole, np.uint8), bounds[1:]):
                content = [xxhash.xxh3_64_intdigest(whole[a:b]) for a, b in zip(start.tolist(), (start + n + LENGTH - 1).tolist())]
                row = np.searchsorted(bounds, start, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor.view(np.int64)),
                        pa.array(np.array(content, np.uint64).view(np.int64)),
                        batch["doc_id"].take(pa.array(row)),
                        batch["text_key"].take(pa.array(row)),
                        pa.array((start - bounds[row]).astype(np.int32)),
                        pa.array(n.astype(np.int32)),
                        pa.array(inside.astype(np.int32)),
                    ],
                    ["anchor", "content", "doc_id", "text_key", "start", "n", "inside"],
                )

    return texts.mapInArrow(run, _PLACED.format(texts.schema["doc_id"].dataType.simpleString()))


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Batches regrouped so that rows of one key, which follow one another, stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            all_rows = pa.Table.from_batches(held).combine_chunks()
            keys = all_rows[key].to_numpy()
            cut = int(np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])[-1])
            held = all_rows[cut:].to_batches()
            if cut:
                yield all_rows[:cut]
    if held:
        yield pa.Table.from_batches(held)


def _compared(placed: DataFrame) -> DataFrame:
    """Segments that repeat an earlier one (``state`` 0), and the first of each content where an
    anchor has several (1: merge their transforms; 2: too many, compare single strings)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches, "anchor", 50_000):
            anchor, content = rows["anchor"].to_numpy(), rows["content"].to_numpy()
            new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
            first = new_anchor | np.r_[True, content[1:] != content[:-1]]
            group = np.cumsum(new_anchor) - 1
            contents = np.bincount(group, first)[group]
            # Repeated rows of one document are the same place, not an earlier one.
            doc = rows["doc_id"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            where = np.stack([doc, rows["text_key"].to_numpy(), rows["start"].to_numpy()])
            head = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
            again = (where != where[:, head]).any(axis=0)
            state = np.where(again, 0, np.where(contents > _MANY, 2, 1))
            keep = again | (first & (contents > 1))
            out = rows.append_column("state", pa.array(state.astype(np.int32))).filter(pa.array(keep))
            yield from out.combine_chunks().to_batches()

    order = ["anchor", "content", "doc_id", "text_key", "start"]
    sorted_rows = placed.repartition("anchor").sortWithinPartitions(*order)
    kind = placed.schema["doc_id"].dataType.simpleString()
    return sorted_rows.mapInArrow(run, _PLACED.format(kind) + ", state int").drop("content")


def _transform(text: np.ndarray, string: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of each string in order, strings one after another, and the inverse order.

    ``text`` has 0 as the end of each string; ``string`` numbers the strings.
    """
    n = len(text)
    at = np.arange(n)
    last = np.r_[np.flatnonzero(text == 0)]
    ends = last[string]
    order = np.lexsort((text, string))
    rank = np.empty(n, np.int64)
    step = 1
    key = string * 257 + text
    while True:
        fresh = np.r_[False, key[order][1:] != key[order][:-1]]
        rank[order] = np.cumsum(fresh)
        if fresh.sum() == n - 1:
            return order, rank
        key = rank * (n + 1) + np.where(at + step <= ends, rank[np.minimum(at + step, n - 1)] + 1, 0)
        order = np.argsort(key, kind="stable")
        step *= 2


def common_starts(strings: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of the strings that share their first ``length`` bytes with another suffix.

    Returns a group number, the string and the offset of each. The strings' transforms are
    merged by refining their interleave: each step takes the next five bytes that precede the
    suffixes, after which these stand in order of five bytes more. Those that agree so far form
    a block.
    """
    if not strings:
        return (np.zeros(0, np.int64),) * 3
    text = np.frombuffer(b"".join(s + b"\xff" for s in strings), np.uint8).astype(np.int64) + 1
    text[text == 256] = 0  # 0xff never occurs in UTF-8
    sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    begins = np.cumsum(sizes) - sizes
    string = np.repeat(np.arange(len(strings)), sizes)
    suffix, rank = _transform(text, string)
    inside, size = suffix - begins[string[suffix]], sizes[string[suffix]]
    code = np.zeros(len(text), np.int64)
    for back in range(1, _CHARS + 1):
        before = suffix + (inside - back) % size - inside
        code |= text[before] << (8 * (back - 1))
    step_back = rank[before].astype(np.int32)
    ended = ((code - 0x0101010101) & ~code & 0x8080808080) != 0  # one of the bytes is 0
    code = np.unique(code, return_inverse=True)[1]
    digits = [(code >> shift & 0xFFFF).astype(np.uint16) for shift in range(0, max(1, int(code.max()).bit_length()), 16)]
    rows, block = np.arange(len(text), dtype=np.int32), np.zeros(len(text), np.int32)
    for _ in range(0, length, _CHARS):
        for digit in digits:  # a stable sort by the preceding bytes
            order = np.argsort(digit[rows], kind="stable")
            rows, block = rows[order], block[order]
        chars = code[rows]
        parts = (chars[1:] != chars[:-1]) | (block[1:] != block[:-1]) | ended[rows[1:]]
        block = np.cumsum(np.r_[True, parts], dtype=np.int32)
        rows = step_back[rows]
        if block[-1] == len(block):
            break
    shared = np.r_[block[1:] == block[:-1], False]
    shared[1:] |= shared[:-1]
    at = suffix[rows[shared]]
    return block[shared], string[at], at - begins[string[at]]


def _promising(anchors: list[int], pieces: list[bytes], inside: list[int]) -> np.ndarray:
    """Which segments share enough around their anchor with another one to hold an equal string."""
    keys, owner = [], []
    for k, (anchor, piece, at) in enumerate(zip(anchors, pieces, inside)):
        for back in range(at % _STEP, at + 1, _STEP):
            if back + LENGTH - _STEP <= len(piece):
                keys.append(xxhash.xxh3_64_intdigest(piece[back : back + LENGTH - _STEP], (anchor + at - back) % 2**64))
                owner.append(k)
    _, key, times = np.unique(np.array(keys, np.uint64), return_inverse=True, return_counts=True)
    return np.unique(np.array(owner, np.int64)[times[key] > 1])


def _merged(pieces: DataFrame) -> DataFrame:
    """Starts, within segments of one anchor, of strings that stand earlier in another segment."""
    kind = pieces.schema["doc_id"].dataType.simpleString()

    def repeats(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.take(pa.array(_promising(*(rows[c].to_pylist() for c in ("anchor", "bytes", "inside")))))
        group, string, offset = common_starts(rows["bytes"].to_pylist())
        # Rows carry their place in document order, so places compare as numbers.
        docs = rows.select(["doc_id", "text_key"]).to_pandas(integer_object_nulls=True)
        ranks = docs.groupby(["doc_id", "text_key"], dropna=False, sort=True).ngroup().to_numpy()
        ranks = ranks - np.where(docs["doc_id"].isna(), len(docs), 0)  # null ids come first
        place = ranks[string] * 2**32 + rows["start"].to_numpy()[string] + offset
        heads = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.zeros(0, np.int64)
        least = np.minimum.reduceat(place, heads) if len(group) else place
        later = place > np.repeat(least, np.diff(np.r_[heads, len(group)]))
        string, offset = string[later], offset[later]
        order = np.lexsort((offset, string))
        string, offset = string[order], offset[order]
        cut = np.flatnonzero(np.r_[True, (string[1:] != string[:-1]) | (offset[1:] != offset[:-1] + 1)]) if len(string) else heads[:0]
        picked = rows.select(["doc_id", "text_key"]).take(pa.array(string[cut])).combine_chunks()
        start = rows["start"].to_numpy()[string[cut]] + offset[cut]
        n = np.diff(np.r_[cut, len(string)])
        columns = [picked[c].combine_chunks() if isinstance(picked[c], pa.ChunkedArray) else picked[c] for c in ("doc_id", "text_key")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))], ["doc_id", "text_key", "start", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches, "anchor", _MERGE // 100):
            yield repeats(rows)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, f"doc_id {kind}, text_key bigint, start int, n int")


def _strings(pieces: DataFrame) -> DataFrame:
    """The same for anchors with very many surroundings: each 100-byte string by its hash."""
    offsets = F.transform(
        F.sequence(F.lit(0), F.col("n") - 1),
        lambda o: F.struct((F.col("start") + o).alias("start"), F.xxhash64("anchor", F.substring("bytes", o + 1, F.lit(LENGTH))).alias("string")),
    )
    single = pieces.select("doc_id", "text_key", F.explode_outer(offsets).alias("s")).select("doc_id", "text_key", "s.*")
    place = F.struct("doc_id", "text_key", "start")
    first = single.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    return single.join(first, "string").where(~place.eqNullSafe(F.col("first"))).select("doc_id", "text_key", "start", F.lit(1).alias("n"))


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Start positions of 100-byte strings that stand earlier, in runs, per document.

    Columns ``doc_id``, ``text_key`` and ``runs`` (array of ``start`` and ``n``). Earlier means a
    smaller id (null first), for equal ids a smaller hash of the text, in one text a smaller
    start. Rows that repeat id and text count as one document. Null and short texts have none.
    """
    texts = _texts(docs, doc_id, text)
    found = materialised(_compared(_segment_rows(texts)), "segments")
    own = ["doc_id", "text_key"]
    open_ = found.where("state > 0").groupBy(*own).agg(F.collect_set(F.struct("anchor", "start", "n", "inside", "state")).alias("segments"))
    open_ = open_.withColumnsRenamed({c: f"{c}_" for c in own})
    same = F.col("doc_id").eqNullSafe(F.col("doc_id_")) & (F.col("text_key") == F.col("text_key_"))
    pieces = texts.join(open_, same)
    cut = F.transform(
        "segments",
        lambda s: F.struct(s["anchor"].alias("anchor"), s["start"].alias("start"), s["n"].alias("n"), s["inside"].alias("inside"), s["state"].alias("state"),
                           F.substring("bytes", s["start"] + 1, s["n"] + LENGTH - 1).alias("bytes")),
    )
    pieces = materialised(pieces.select(*own, F.explode_outer(cut).alias("s")).select(*own, "s.*"), "surroundings")
    runs = found.where("state = 0").select(*own, "start", "n")
    runs = runs.union(_merged(pieces.where("state = 1"))).union(_strings(pieces.where("state = 2")))
    return runs.groupBy(*own).agg(F.collect_set(F.struct("start", "n")).alias("runs"))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` (all input columns as a struct) with what is left of each text.

    Adds ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.
    """
    spans = repeated_spans(docs, doc_id, text)
    df = packed(docs, own_id=docs[doc_id], own_key=text_key(text_of(docs[text])), bytes=text_of(docs[text]).cast("binary"))
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_key") == F.col("text_key"))
    df = df.join(spans, same, "left").select("row", "bytes", F.col("runs.start").alias("starts"), F.col("runs.n").alias("counts"))
    kind = df.schema["row"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [remaining(b.as_py(), s.as_py(), n.as_py()) for b, s, n in zip(batch["bytes"], batch["starts"], batch["counts"])]
            columns = [pa.array([o[k] for o in out], t) for k, t in enumerate((pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["row"], *columns], ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    return df.mapInArrow(run, f"row {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def remaining(data: bytes, starts: list[int] | None, counts: list[int] | None) -> tuple[bytes, int, int, int]:
    """The bytes outside all repeated strings, the size, the bytes removed, and in how many runs."""
    if not starts:
        return data, len(data), 0, 0
    change = np.zeros(len(data) + 1, np.int64)
    begin = np.array(starts)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + np.array(counts) + LENGTH - 1, -1)
    covered = np.cumsum(change[:-1]) > 0
    kept = np.frombuffer(data, np.uint8)[~covered].tobytes()
    return kept, len(data), len(data) - len(kept), int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())


def deduplicated_texts(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text``, and ``n_chars`` to match.

    A character that a cut splits goes wholly. Documents with nothing but white space left go;
    texts that were null or empty before stay as they are.
    """
    df = without_repeats(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [k.as_py().decode("utf-8", "ignore") for k in batch["kept"]]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["n_removed"], pa.array(texts, pa.string())], ["row", "n_removed", "left"])

    df = df.mapInArrow(run, f"row {df.schema['row'].dataType.simpleString()}, n_removed bigint, left string")
    df = df.where((F.col("n_removed") == 0) | F.col("left").rlike(r"[^\x20\x09-\x0D]"))
    cut = F.col("n_removed") > 0
    changed = {"text": F.when(cut, F.col("left")).otherwise(F.col("row.text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.length("left").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    return unpacked(df, *(c.alias(n) for n, c in changed.items()), replace=tuple(changed)).select(*docs.columns)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    df = without_repeats(table(spark, root, "documents").select("doc_id", "text"))
    return df.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
