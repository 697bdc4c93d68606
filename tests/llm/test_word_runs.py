"""Periodic stretches of words on small rows, compared with a search over all periods; all texts are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from hydroflux.llm import word_runs


def plain_runs(words, shortest):
    """Every maximal stretch of a period, for all periods, without multiples of a smaller period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start >= period and stop - start + period >= shortest:
                found.setdefault((start, stop + period - start), period)
            start = stop + 1
    return sorted((start, period, length) for (start, length), period in found.items())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    out = [None, "", " \n ", "a " * 11, "a " * 12, "a\tb\n" * 6, "a b " * 5 + "a", "x " * 5000 + "y " * 5000]
    for _ in range(150):
        words = []
        while len(words) < rng.randint(1, 120):
            unit = rng.choices("abc" if rng.random() < 0.6 else "abcdefghij", k=rng.randint(1, 9))
            words += (unit * rng.randint(1, 6))[: rng.randint(1, 40)]
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("shortest", [4, 7, 12])
def test_runs_match_a_search_over_all_periods(spark, monkeypatch, texts, shortest):
    monkeypatch.setattr(word_runs, "_BATCH", 500)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    got = word_runs.word_runs(docs, shortest).collect()
    assert len(got) == len(texts)
    for row in got:
        words = (texts[row.doc_id] or "").split()
        runs = plain_runs(words, shortest)
        assert [(r.start, r.period, r.length) for r in row.runs] == runs and row.n_words == len(words)
        dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_lyndon_lengths_match_the_definition():
    rng = random.Random(3)
    for _ in range(200):
        s = [rng.randint(1, 3) for _ in range(rng.randint(1, 25))]
        got = word_runs.lyndon_lengths([*s, 0, *s, 0])
        want = [max(n for n in range(1, len(s) - i + 1) if all(s[i : i + n] < s[k : i + n] for k in range(i + 1, i + n))) for i in range(len(s))]
        assert got == [*want, 1, *want, 1]


def test_digests_of_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "go " + "a b c " * 4 + "x " * 12), (2, "no runs"), (None, None)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in word_runs.run_digests(docs).collect()}
    assert tuple(got[1])[:6] == (1, 2, 1, 12, 3, 4000)
    assert got[1].runs_sha256 == hashlib.sha256(b"1,12,3\n13,12,1\n").hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"go a b c x").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[None])[1:] == (0, None, None, None, None, empty, empty) and got[2].n_runs == 0
    assert word_runs.run_digests(docs.limit(0)).count() == 0
