"""Licence texts in documents, against a plain search."""

from __future__ import annotations

import random
import re

from hydroflux.llm.license_scan import LICENSE_WORD, PHRASES, license_labels, templates
from hydroflux.llm.license_texts import BSD_3_CLAUSE, FULL_TEXTS, MIT


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(5)
    # Made-up texts of licence words in any order, so that phrases overlap and repeat.
    words = "cc by CC-BY all rights reserved general public license, (c)".split()
    texts = [None, "", "by", "cc", "cc by"] + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in license_labels(docs, templates(spark)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        found = re.findall(LICENSE_WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in PHRASES for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        want = (len(found), len(places), min(starts, default=None), max(starts, default=None), labels)
        assert (got[k].n_words, got[k].n_base, got[k].first_word, got[k].last_word, got[k].base_labels) == want


def test_altered_full_texts_are_found_and_reordered_ones_are_not(spark):
    rng = random.Random(1)
    body = MIT[MIT.index("to deal in") :]
    altered = body.replace("AUTHORS OR COPYRIGHT HOLDERS", "RIVER GAUGE COMPANY OF THE UPPER VALLEY").replace("merge, ", "")
    words = body.split()
    parts = [words[k : k + 12] for k in range(0, len(words), 12)]
    rng.shuffle(parts)
    shuffled = rng.sample(words, len(words))
    holder = BSD_3_CLAUSE.replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "A COMPANY").replace("the copyright holder", "A Company Limited")
    texts = [altered, " ".join(w for p in parts for w in p), " ".join(shuffled), "Some code. " * 50 + holder, *(t for t, _ in FULL_TEXTS)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    full = templates(spark, phrases=(), notices=())
    got = {r.doc_id: (r.labels, r.score) for r in license_labels(docs, full).collect()}
    assert [got[k][0] for k in range(4)] == ["mit", "", "", "bsd"] and got[0][1] < 1
    assert [got[k + 4] for k in range(len(FULL_TEXTS))] == [(label, 1.0) for _, label in FULL_TEXTS]
