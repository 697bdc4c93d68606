"""Near duplicates by shingle sets on small rows, compared with all pairs; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hydroflux.llm import set_sketch

WORDS = [f"w{k}" for k in range(400)]


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def groups(rows):
    """Smallest id of each row's group by comparing all pairs."""
    sets = {k: shingle_set(t) for k, t in rows}
    root = {k: k for k in sets}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return {k: top(k) for k in sets}


@pytest.fixture(scope="module")
def rows():
    """Families around the limit, copies, short texts, texts without words and a very long text."""
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = rng.choices(WORDS, k=rng.choice([8, 40, 150]))
        texts += [" ".join(edited(base, rng, rng.randint(0, 1 + len(base) // 12))) for _ in range(15)]
    long = rng.choices(WORDS, k=60_000)
    texts += [" ".join(long), " ".join([*long, "end"]), None, "", " \t\n", None, "One", "one ", "a b c d e f", "A b\nc d e", "é É", "É é"]
    return list(enumerate(texts))


@pytest.mark.parametrize("limits", [None, (4, 300)], ids=["whole groups", "chunks"])
def test_groups_match_all_pairs(spark, monkeypatch, rows, limits):
    if limits:
        monkeypatch.setattr(set_sketch, "BUCKET_SETS", limits[0])
        monkeypatch.setattr(set_sketch, "FAMILY_SHINGLES", limits[1])
    repeated = [(k, t, "x", 1) for k, t in rows + rows[:5]]
    docs = spark.createDataFrame(repeated, "doc_id bigint, text string, set_key string, family int")
    got = set_sketch.similar_groups(docs).collect()
    want = groups(rows)
    assert len(got) == len(repeated) and {r.doc_id: r["first"].doc_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {k: len(shingle_set(t)) for k, t in rows}


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (None, None), (None, "d")], "doc_id bigint, text string")
    got = [(r.doc_id, r.n_shingles, r["first"].doc_id) for r in set_sketch.similar_groups(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 2, 3), (3, 2, 3), (None, 0, None), (None, 1, None)], key=str)
    assert set_sketch.similar_groups(docs.limit(0)).count() == 0


def test_registers_merge_and_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = np.unique(rng.integers(0, 2**64, 30_000, np.uint64))
    one, other = pool[:20_000], pool[5_000:]
    union, a, b = set_sketch.registers([pool, one, other]).astype(int)
    assert (np.maximum(a, b) == union).all()
    estimate = set_sketch.joint_estimate(a, len(one), b[None], np.array([len(other)]))
    assert abs(estimate[0] - 15_000 / len(pool)) < 0.15
