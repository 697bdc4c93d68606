"""The corpus pipeline from landed tables to a mix; all texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = "river gauge flow rain stage level station lake bank water rises falls slowly near the old bridge after long storms".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.randint(0, 99)}" for _ in range(n))


def test_every_stage_takes_effect(spark, tmp_path):
    question = "A boat leaves the old harbour with 40 people and comes back with 25 of them. How many people stayed on the island?"
    passage = prose(1, 60)
    texts = {k: prose(k, 120) for k in range(10, 40)}
    texts |= {1: "too short", 2: texts[10], 3: prose(3, 80) + "\n" + passage, 4: passage + "\n" + prose(4, 80), 5: prose(5, 60) + "\n" + question, 6: None}
    rows = [(k, t, "en", "ab"[k % 2], len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got and not {1, 5, 6, 10} & set(got)
    assert all(r.text == texts[k] for k, r in got.items() if k != 4)
    assert 4 not in got or (passage[10:-10] not in got[4].text and texts[4].endswith(got[4].text[-50:]))
