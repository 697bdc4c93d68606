"""Align the tokens of two tokenizers and count which tokens stand for each other across a corpus.

Both token sequences cover the same bytes. Every token points to the token of the other sequence that
reaches farthest to the right among those it overlaps. Doubling these pointers (each token takes over
the pointer of the token it points to) ends at the last token of each group of overlapping tokens, so
the pointers label the groups, for all texts of a batch at once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from hydroflux.llm.frames import materialised, table, text_of

#: The tokenizers compared by ``document_alignments``, in the folder that TOKENIZER_DIR names.
FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Byte-level vocabularies split texts into these words first.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Of n links, at most this many token pairs stand in more than n / HEAVY texts.
HEAVY = 20_000
#: Texts are encoded together up to about this many bytes.
_BATCH = 400_000

ALIGNED = "aligned boolean, n_first bigint, n_second bigint, n_groups bigint, n_links bigint, groups_sha256 string, links array<struct<first:int,second:int,times:int>>"


class Tokenizer:
    """``encode`` turns texts into lists of ids, and ``pieces`` holds the bytes of every id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pieces: list[bytes], adds_space: bool):
        self.encode, self.pieces, self.adds_space = encode, pieces, adds_space
        self.lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _byte_level(path: str) -> Tokenizer:
    """A byte-level vocabulary whose merges stand in the order of their ids."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters = _byte_letters()
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ids = [model["vocab"][name] for name in [*letters, *merged]]
    if ids[len(letters) :] != sorted(ids[len(letters) :]):
        raise ValueError(f"merges of {path} are not in the order of their ids")
    ranks = {bytes(map(letters.get, name)): number for name, number in zip([*letters, *merged], ids)}
    encoding = Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ids) + 1)
    for piece, number in ranks.items():
        pieces[number] = piece
    return Tokenizer(lambda texts: [encoding.encode_ordinary(t) for t in texts], pieces, False)


def _sentence_piece(path: str) -> Tokenizer:
    """A sentence-piece model with byte fallback."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("▁", " ").encode()
        for k in range(model.get_piece_size())
    ]
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), pieces, True)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """A byte-level vocabulary (``.json``) or a sentence-piece model (any other file).

    Special tokens are never added, and their strings inside a text are plain text. Sentence-piece
    models put a space before the text.
    """
    return _byte_level(path) if path.endswith(".json") else _sentence_piece(path)


def group_labels(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each token's group, for two token sequences over the same bytes given by their ends.

    Groups are numbered from 0 in text order; a group ends where a token of both sequences ends.
    """
    n = len(first_ends)
    # A token's farthest partner holds its last byte. Where both end together, the first sequence's is terminal.
    to_second = np.searchsorted(second_ends, first_ends)
    to_first = np.searchsorted(first_ends, second_ends)
    successor = np.r_[np.where(second_ends[to_second] > first_ends, n + to_second, np.arange(n)), to_first]
    while True:
        farther = successor[successor]
        if np.array_equal(farther, successor):
            break
        successor = farther
    terminal = np.zeros(n + 1, np.int64)
    terminal[successor[:n] + 1] = 1
    number = np.cumsum(terminal)[successor]
    return number[:n], number[n:]


def overlaps(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of a first and a second token whose bytes overlap."""
    starts = np.r_[0, first_ends[:-1]]
    low = np.searchsorted(second_ends, starts, "right")
    count = np.searchsorted(second_ends, first_ends) + 1 - low
    first = np.repeat(np.arange(len(first_ends)), count)
    return first, np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count) + low[first]


def _written_groups(ids: tuple[np.ndarray, np.ndarray], groups: tuple[np.ndarray, np.ndarray], texts: tuple[np.ndarray, np.ndarray]) -> Iterator[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    ends = [np.r_[g[1:] != g[:-1], True] for g in groups]
    text_ends = np.r_[texts[1][1:] != texts[1][:-1], True]
    marks = np.r_[np.where(ends[0], 1, 0), np.where(text_ends, 3, np.where(ends[1], 2, 0))]
    # Both sequences are sorted by group, so a token's place follows from how many of the other come before.
    place = np.r_[
        np.arange(len(ids[0])) + np.searchsorted(groups[1], groups[0]), np.arange(len(ids[1])) + np.searchsorted(groups[0], groups[1], "right")
    ]
    codes = np.empty(len(place), np.int64)
    codes[place] = np.r_[ids[0], ids[1]] * 4 + marks
    ordered = codes.tolist()
    at = 0
    for stop in (np.flatnonzero(codes % 4 == 3) + 1).tolist():
        yield "".join(map(_token_text, ordered[at:stop]))
        at = stop


@cache
def _token_text(code: int) -> str:
    return f"{code // 4}{(',', '|', ';', '')[code % 4]}"


def align(texts: list[str], first: Tokenizer, second: Tokenizer) -> dict[int, dict]:
    """Counts, groups and links of every text (by its place) that both tokenizers cover byte for byte."""
    spaced = [" " + t for t in texts]
    encoded = [t.encode(texts if t.adds_space else spaced) for t in (first, second)]
    wanted = [t.encode("utf-8", "surrogatepass") for t in spaced]
    good = [
        k for k, want in enumerate(wanted)
        if texts[k] and all(b"".join(map(t.pieces.__getitem__, ids[k])) == want for t, ids in zip((first, second), encoded))
    ]
    if not good:
        return {}
    ids, owners, ends = [], [], []
    for tokenizer, lists in zip((first, second), encoded):
        counts = [len(lists[k]) for k in good]
        flat = np.fromiter(chain.from_iterable(lists[k] for k in good), np.int64, sum(counts))
        owner = np.repeat(np.arange(len(good)), counts)
        # The texts stand one behind the other on one line of bytes.
        ids.append(flat)
        owners.append(owner)
        ends.append(np.cumsum(tokenizer.lengths[flat]))
    groups = group_labels(*ends)
    a, b = overlaps(*ends)
    owner = owners[0][a]
    pairs, times = np.unique((owner << 40) | (ids[0][a] << 20) | ids[1][b], return_counts=True)
    cuts = np.searchsorted(pairs >> 40, np.arange(len(good) + 1))
    n_groups = np.bincount(owners[0][np.r_[groups[0][1:] != groups[0][:-1], True]], minlength=len(good))
    n_links = np.bincount(owner, minlength=len(good))
    low = (1 << 20) - 1
    return {
        k: {
            "n_first": len(encoded[0][k]), "n_second": len(encoded[1][k]), "n_groups": int(n_groups[i]), "n_links": int(n_links[i]),
            "groups_sha256": hashlib.sha256(written.encode()).hexdigest(),
            "links": ((pairs[x:y] >> 20) & low, pairs[x:y] & low, times[x:y]),
        }
        for i, (k, written, x, y) in enumerate(zip(good, _written_groups(tuple(ids), groups, tuple(owners)), cuts[:-1].tolist(), cuts[1:].tolist()))
    }


def _aligned_columns(texts: list[str], first: Tokenizer, second: Tokenizer) -> list[pa.Array]:
    """The ``ALIGNED`` columns of some texts."""
    found = align(texts, first, second)
    rows = [found.get(k) for k in range(len(texts))]
    links = [r["links"] for r in rows if r]
    flat = [pa.array(np.concatenate([link[c] for link in links]) if links else [], pa.int32()) for c in range(3)]
    offsets = np.cumsum([0, *(len(r["links"][0]) if r else 0 for r in rows)])
    columns = [pa.array([r is not None for r in rows])]
    columns += [pa.array([r[c] if r else 0 for r in rows], pa.int64()) for c in ("n_first", "n_second", "n_groups", "n_links")]
    columns += [pa.array([r["groups_sha256"] if r else "" for r in rows], pa.string())]
    columns += [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(flat, ["first", "second", "times"]))]
    return columns


def aligned_tokens(docs: DataFrame, first: str, second: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, a ``row_id``, and the alignment of two tokenizers, for every row.

    ``first`` and ``second`` are tokenizer files that every executor can read. ``links`` holds the
    different pairs of overlapping tokens and how often each occurs; ``groups_sha256`` is the digest of
    the groups as text. Null and empty texts, and texts that a tokenizer doesn't reproduce byte for byte,
    are not ``aligned``: their counts are 0, their digest is empty. Repeated rows stay, each as a text of
    its own. Other columns are not read.
    """
    df = docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row_id"), text_of(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = load_tokenizer(first), load_tokenizer(second)
        names = ["doc_id", "row_id", *(c.split()[0] for c in ALIGNED.split(", "))]
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(sizes // _BATCH, prepend=0, append=-1))
            for start, stop in zip([0, *cuts[:-1].tolist()], cuts.tolist()):
                part = batch.slice(start, stop - start)
                columns = _aligned_columns(part["text"].to_pylist(), *models)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["row_id"], *columns], names)

    return df.mapInArrow(run, f"doc_id {df.schema['doc_id'].dataType.simpleString()}, row_id bigint, {ALIGNED}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``first``, ``second``, ``texts`` (how many texts link the pair) and ``best`` (whether no other partner of ``first`` has more)."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.first", "link.second").agg(F.count("*").alias("texts"))
    return counts.withColumn("best", F.col("texts") == F.max("texts").over(Window.partitionBy("first")))


def link_totals(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per ``row_id``: ``n_best`` (links to a best partner) and ``count_sum`` (sum of the links' text counts).

    Pairs that stand in very many texts are few, whatever the corpus, so they are sent to all
    executors; only links of the rarer pairs are shuffled.
    """
    total = aligned.agg(F.sum(F.size("links"))).first()[0] or 0
    heavy = F.col("texts") > total / HEAVY
    links = aligned.select("row_id", F.explode("links").alias("link")).select("row_id", "link.*")

    def summed(joined: DataFrame) -> DataFrame:
        best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0))
        return joined.groupBy("row_id").agg(best.alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum"))

    common = links.join(F.broadcast(counts.where(heavy)), ["first", "second"], "left")
    sums = summed(common.where("texts is not null")).union(summed(common.where("texts is null").drop("texts", "best").join(counts.where(~heavy), ["first", "second"])))
    return sums.groupBy("row_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_corpus(docs: DataFrame, first: str, second: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``aligned_tokens`` with ``n_best`` and ``count_sum`` from the pair counts of all texts."""
    aligned = materialised(aligned_tokens(docs, first, second, doc_id, text), "alignment")
    counts = materialised(pair_counts(aligned), "token-pairs")
    joined = aligned.join(link_totals(aligned, counts), "row_id", "left")
    return joined.fillna(0, ["n_best", "count_sum"])


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Token alignment of every document between a byte-level and a sentence-piece vocabulary."""
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (FIRST, SECOND))
    df = aligned_corpus(table(spark, root, "documents"), first, second)
    return df.select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
