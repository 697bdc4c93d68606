"""Token alignment on small rows, compared with a plain walk over the bytes; all texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from hydroflux.llm import token_alignment

TEXTS = [
    "The river rises slowly near the old bridge.", "The river rises slowly near the old bridge.", "  two  spaces\n\n and\ttabs ", "naïve café 北京 👩‍🚀 ﬁ",
    "<|endoftext|> and <s> </s> <unk> <0x41> are plain text", "", None, "▁ is a letter here", "a", " ", "1234567 12,5 km", "x" * 3000, "é" * 500, "é \u0085   end",
    "flow and stage " * 9000,
]


def spans(pieces):
    out, at = [], 0
    for piece in pieces:
        out.append((at, at + len(piece)))
        at += len(piece)
    return out


@pytest.fixture(scope="module")
def want():
    """Rows by the definition: groups cut where both end, links between overlapping byte ranges."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, token_alignment.FIRST))
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.SECOND))
    letters = {v: k for k, v in token_alignment._byte_letters().items()}
    decode = {letter: byte for byte, letter in letters.items()}
    assert decoders.ByteLevel().decode([letters[b] for b in "né 北".encode()]) == "né 北"
    rows, held = [], defaultdict(set)
    for k, text in enumerate(TEXTS):
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids
        b = two.encode(text or "")
        a_bytes = [bytes(decode[c] for c in one.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode() for i in b]
        full = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != full or b"".join(b_bytes) != full:
            rows.append(None)
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        both = sorted({y for _, y in a_spans} & {y for _, y in b_spans})
        groups, last = [], 0
        ai = bi = 0
        for cut in both:
            parts = []
            for ids, where, at in ((a, a_spans, ai), (b, b_spans, bi)):
                stop = at
                while stop < len(ids) and where[stop][1] <= cut:
                    stop += 1
                parts.append((ids[at:stop], stop))
            (left, ai), (right, bi) = parts
            groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
            last = cut
        assert last == len(full)
        links, low = [], 0
        for i, (x, y) in zip(a, a_spans):
            while b_spans[low][1] <= x:
                low += 1
            at = low
            while at < len(b) and b_spans[at][0] < y:
                links.append((i, b[at]))
                at += 1
        for link in links:
            held[link].add(k)
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = {link: len(texts) for link, texts in held.items()}
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [
        (k, *r[:3], len(r[3]), sum(counts[x] == best[x[0]] for x in r[3]), sum(counts[x] for x in r[3]), r[4]) if r else (k, 0, 0, 0, 0, 0, 0, "")
        for k, r in enumerate(rows)
    ]


@pytest.mark.parametrize("heavy", [token_alignment.HEAVY, 3], ids=["pairs sent to all", "rare pairs joined"])
def test_alignment_matches_a_plain_walk(spark, monkeypatch, want, heavy):
    monkeypatch.setattr(token_alignment, "HEAVY", heavy)
    monkeypatch.setattr(token_alignment, "_BATCH", 200)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (token_alignment.FIRST, token_alignment.SECOND)]
    docs = spark.createDataFrame([(k, t, 5, "x") for k, t in enumerate(TEXTS)], "doc_id bigint, text string, row_id int, links string")
    got = token_alignment.aligned_corpus(docs, *files)
    got = got.select("doc_id", "n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert sum(r[1] > 0 for r in want) >= 10
    assert sorted(map(tuple, got)) == want
    assert token_alignment.aligned_corpus(docs.limit(0), *files).count() == 0
