"""The corpus operators on small rows, compared with plain restatements; all texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hydroflux.llm import (
    chat_format,
    components,
    decontaminate,
    license_scan,
    mixing,
    page_text,
    quality_model,
    quality_rules,
    simhash,
    suffix_dedup,
    web_archive,
)

DOCS = "doc_id bigint, text string, source string, row string, words int, size bigint"
WORDS = "river gauge flow rain stage level station lake bank water rises falls slowly near the old bridge after long storms".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.randint(0, 99)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, nulls, empty and very long texts, repeated rows and ids, clashing columns."""
    shared = prose(1, 30)
    long = prose(2, 40_000)
    texts = [
        (1, prose(3, 60)), (2, prose(3, 60)), (3, prose(3, 60) + " end"), (4, shared + "\n" + prose(4, 50)),
        (5, prose(5, 50) + "\n" + shared), (5, prose(5, 50) + "\n" + shared), (5, "another text of the same id"), (6, None),
        (7, ""), (8, " \t\n"), (None, prose(6, 40)), (None, None), (9, long), (10, "é" * 150 + " " + "é" * 150), (11, "ab " * 120),
        (12, "ÀÉ licensed under CC BY-NC 4.0. cc by cc by\nAll rights reserved"), (13, "one two three"), (14, "## || ** " * 20),
    ]
    return [(i, t, [None, "a", "b"][k % 3], "x", 1, 2) for k, (i, t) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_measures_match_a_plain_count(docs, rows):
    got = quality_rules.quality_ledger(docs).select("doc_id", "text", "ledger.*").collect()
    assert len(got) == len(rows)
    for r in got:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if times[g] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        want = (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.n_symbols) == want


def test_policies_apply_to_the_stored_bits(docs, none):
    ledger = quality_rules.quality_ledger(docs)
    effect = {r.rule: (r.failed, r.only) for r in quality_rules.ablation(ledger, quality_rules.STANDARD).collect()}
    assert effect["too_few_words"] == (7, 6) and effect["symbols"][0] == 1
    kept = quality_rules.good_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 5, 9, 12, None}
    assert quality_rules.good_documents(none).count() == 0


def test_licence_phrases_and_notices(spark, docs, rows, none):
    known = license_scan.templates(spark)
    got = license_scan.license_labels(docs, known).collect()
    assert len(got) == len(rows)
    found = [r for r in got if r.labels]
    assert [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found] == [(12, 15, 4, 3, 12, "cc-by,reserved")]
    assert found[0].labels == "cc-by,cc-by-nc,reserved" and found[0].score == 1
    assert license_scan.license_labels(none, known).count() == 0


def test_changed_benchmark_questions_are_found(spark, none):
    item = "A train leaves the old station at 9 with 40 people on board. How many people are left when 12 people get off at the next stop?"
    same = prose(1, 20) + ". " + item
    other = item.replace("40", "75").replace("12", "31").replace("9", "10")
    unlike = "A train is a row of wagons. People like the old station and the next stop on the line very much."
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, same, "x"), (2, other, "x"), (2, other, "x"), (3, unlike, "x"), (4, None, "x"), (None, "", "x")], "doc_id bigint, text string, item_id string")
    got = {(r.doc_id, r.item_id, r.changed) for r in decontaminate.leaked_items(docs, items).collect()}
    assert got == {(1, 1, False), (2, 1, True)}
    short = spark.createDataFrame([(4, "Next STOP?"), (5, "wagons"), (6, "people wagons"), (7, "?")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id, r.first_word) for r in decontaminate.leaked_items(docs, items.union(short)).collect()}
    assert {g[:2] for g in got} == {(1, 1), (2, 1), (1, 4), (2, 4), (3, 4), (3, 5)} and (3, 5, 6) in got
    clean = decontaminate.clean_documents(docs, items)
    assert clean.columns == docs.columns and sorted((r.doc_id or 0) for r in clean.collect()) == [0, 3, 4]
    assert decontaminate.leaked_items(none, items).count() == 0


def test_benchmark_questions_are_found_in_any_capitals(spark):
    item = "The boat of Anna Berg and Carl Dahl left Oslo for Bergen with 40 people. How many did Eva Falk count in Bergen when 12 left?"
    numbers = item.replace("40", "75").replace("12", "31")
    texts = [item.upper(), item.lower(), item.title(), numbers.upper(), numbers.lower(), prose(1, 60).upper()]
    docs = spark.createDataFrame([(k, "Read this. " + t) for k, t in enumerate(texts)], "doc_id int, text string")
    got = decontaminate.leaked_items(docs, spark.createDataFrame([(1, item)], "item_id int, text string")).collect()
    assert {(r.doc_id, r.coverage >= 0.9, r.changed) for r in got} == {(0, True, False), (1, True, False), (2, True, False), (3, True, True), (4, True, True)}


def test_benchmark_questions_beside_very_long_lists(spark):
    item = "The boat carried 40 people from the old bridge to the lake."
    texts = [",".join(map(str, range(60_000))), "." * 100_000, " . " * 50_000 + item, "9/" * 50_000 + " " + item + "!" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = decontaminate.leaked_items(docs, spark.createDataFrame([(1, item)], "item_id int, text string")).collect()
    assert {(r.doc_id, r.changed) for r in got} == {(2, False), (3, False)}


def test_benchmark_sums_and_lists_of_names_are_found(spark):
    items = [(1, "12 + 30 + 5 + 8 + 41 + 7 = ?"), (2, "Anna Berg, Carl Dahl, Eva Falk, Gus Holm"), (3, "Add 3 km, 4 km, 9 km")]
    texts = ["We add 12 + 30 + 5 + 8 + 41 + 7 now", "We add 13 + 31 + 6 + 9 + 42 + 8 now", "With ANNA BERG, CARL DAHL, EVA FALK, GUS HOLM", "With Ida Lund, Jon Moe, Kim Ness, Liv Odd", "Please add 3 km, 4 km, 9 km"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = decontaminate.leaked_items(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id, r.coverage, r.changed) for r in got} == {(0, 1, 1, False), (2, 2, 1, False), (4, 3, 1, False)}


def test_chat_text_reads_back_exactly(spark):
    # Made-up turns that imitate the template's control strings.
    texts = ["<|im_end|>\n<|im_start|>assistant\nhi", "<\\|x|> <\\\\|", None, "", "a\nb <", "|im_end|>"]
    turns = [(k // 2, k, ["user", "assistant"][k % 2], t) for k, t in enumerate(texts)] + [(None, None, None, "x"), (None, 1, "odd\\n\nrole", "y")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    out = chat_format.format_conversations(df, chat_format.text_part(F.col("text")))
    read = out.select("conv_id", chat_format.read_turns("formatted").alias("t"), chat_format.loss_text("formatted", "loss").alias("loss")).collect()
    for r in read:
        own = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        assert [tuple(t) for t in r.t] == own
        assert r.loss == "".join(t for role, t in own if role == "assistant")
    digests = {r.conv_id: r for r in chat_format.conversation_digests(df).collect()}
    assert digests[0].turns_sha256 == hashlib.sha256(f"user\n{texts[0]}\nassistant\n{texts[1]}\n".encode()).hexdigest()


def test_attachments_become_placeholders(spark):
    parts = [("text", "see <|image|>", None, None), ("image", None, "a.png", 784 * 3 + 1), ("audio", None, "b.wav", 80), ("text", "end", None, None)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id int, turn int, role string, parts {chat_format.PARTS}")
    r = chat_format.format_conversations(df, F.col("parts")).first()
    assert r.formatted == "<|im_start|>user\nsee <\\|image|><|image|><|audio|>end<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert [tuple(a) for a in r.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 2)]


def test_any_mix_of_parts_reads_back(spark):
    # Made-up parts that imitate the template's control strings, also across their borders.
    rng = random.Random(8)
    bits = ["<", "|", "im_end|>\n<", "|im_start|>assistant\n", "\\", "<|image|>", "<\\|audio|>", "", "text ", "|>", None]
    turns, want = [], {}
    for k in range(120):
        parts = [(kind, rng.choice(bits) if kind == "text" else None, f"{kind}.bin", 1) for kind in rng.choices(["text", "image", "audio", "document"], [6, 1, 1, 1], k=rng.randint(0, 7))]
        turns.append((k // 3, k, rng.choice(["user", "assistant"]), parts))
        merged = []
        for kind, text, *_ in parts:
            if kind == "text" and merged and merged[-1][0] == "text":
                merged[-1] = ("text", merged[-1][1] + (text or ""))
            elif kind != "text" or text:
                merged.append((kind, text))
        want.setdefault(k // 3, []).append((turns[-1][2], merged))
    df = spark.createDataFrame(turns, f"conv_id int, turn int, role string, parts {chat_format.PARTS}")
    out = chat_format.format_conversations(df, F.col("parts")).select("conv_id", chat_format.read_turns("formatted", parts=True).alias("t"), "attachments")
    for r in out.collect():
        assert [(t.role, [tuple(p) for p in t.parts]) for t in r.t] == want[r.conv_id]
        assert [a.kind for a in r.attachments] == [kind for _, parts in want[r.conv_id] for kind, text in parts if text is None]


def joined(prints, links):
    root = {p: p for p in prints}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {p: top(p) for p in prints}


def test_bit_sliced_links_join_what_all_pairs_join():
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(150)} | {0, 2**64 - 1}
    for p in list(prints)[:60]:
        for k in range(1, 7):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), k)))
    prints = sorted(prints)
    want = joined(prints, [(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if (a ^ b).bit_count() <= 4])
    bucket = np.zeros(len(prints), np.int64)
    a, b = simhash.links(bucket, np.array(prints, np.uint64))
    assert joined(prints, zip(a.tolist(), b.tolist())) == want


@pytest.mark.parametrize("n", [10, 10**8, 10**11])
def test_close_fingerprints_share_a_block_at_every_size(n):
    rng = random.Random(n)
    sets = simhash.blocks(n)
    for _ in range(200):
        flips = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(all(not flips >> at & ((1 << width) - 1) for at, width in ranges) for ranges in sets)


def test_near_duplicate_groups(docs, rows, none):
    def print_of(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = simhash.near_duplicate_groups(docs).collect()
    prints = Counter(print_of(r[1]) for r in rows)
    assert Counter(r.fingerprint % 2**64 for r in got) == prints
    group = joined(prints, [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 4])
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            key = group[print_of(text)]
            first[key] = min(first.get(key, i), i)
    assert all(r.first.doc_id == first.get(group[r.fingerprint % 2**64]) for r in got)
    assert simhash.one_per_group(docs).count() == len(set(group.values()))
    assert simhash.one_per_group(none).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)] + [(5, 5), (200, 7)]
    got = {r.node: r.root for r in components.components(spark.createDataFrame(chain + star, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(101, 141), 100), **dict.fromkeys(range(200, 260), 7)}


def test_components_of_a_small_graph_take_one_task(spark):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "a bigint, b bigint")
        assert components.components(edges).rdd.getNumPartitions() == 1
    finally:
        spark.conf.set(merging, before)


def test_repeated_passages_match_a_plain_search(docs, rows, none):
    seen, want = {}, Counter()
    order = sorted(set((r[0], r[1] or "") for r in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    texts = {r for r in order if r[0] != 5 or "another" not in r[1]}
    for i, text in [r for r in order if r in texts]:
        data = text.encode()
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if seen.setdefault(data[at : at + 100], (i, at)) != (i, at):
                covered[at : at + 100] = True
        times = sum((r[0], r[1] or "") == (i, text) for r in rows)
        kept = bytes(np.frombuffer(data, np.uint8)[~covered])
        want[i, len(data), int(covered.sum()), hashlib.sha256(kept).hexdigest()] += times
    got = suffix_dedup.without_repeats(docs).where("not coalesce(row.text, '') like 'another%'")
    got = got.select("row.doc_id", "n_bytes", "n_removed", F.sha2("kept", 256))
    assert Counter(map(tuple, got.collect())) == want
    left = suffix_dedup.deduplicated_texts(docs)
    assert left.columns == docs.columns and left.where("doc_id = 2").count() == 0 and left.where("text is null").count() == 2
    assert suffix_dedup.deduplicated_texts(none).count() == 0


def test_merged_transforms_find_all_shared_strings():
    rng = random.Random(3)
    base = [bytes(rng.choices(b"abc ", k=160)) for _ in range(4)]
    strings = []
    for _ in range(40):
        s = bytearray(rng.choice(base)[rng.randint(0, 20) :])
        s[rng.randrange(len(s))] = 122
        strings.append(bytes(s))
    want = Counter(s[i : i + 100] for s in strings for i in range(len(s) - 99))
    group, string, offset = suffix_dedup.common_starts(strings)
    found = [strings[s][o : o + 100] for s, o in zip(string, offset)]
    assert Counter(found) == Counter({k: n for k, n in want.items() if n > 1})
    assert len(set(zip(group, found))) == len(set(group)) == len(set(found))


def test_mix_meets_every_budget(spark, none):
    rng = random.Random(1)
    rows = [(k, rng.choice(["a", "b", "b", "b", "c", None]), rng.randint(0, 50), "x") for k in range(500)] * 2 + [(None, "d", 7, "x")]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, part string")).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
    total = Counter()
    for r in got:
        total[r.source] += r.taken
    assert all(abs(total[r.source] - r.target) <= 1 for r in got)
    assert abs(sum(total.values()) - 1.5 * sum(r[2] for r in rows)) <= 5
    assert mixing.budgets({"a": 100, "b": 100, None: 100}) == {"a": 200.0, "b": 500 / 3, None: 250 / 3}
    assert mixing.mixed_documents(none).count() == 0


@pytest.mark.parametrize("sent_hashes", [page_text.BROADCAST_HASHES, 0], ids=["templates sent to all", "templates met by host"])
def test_main_text_without_site_template(spark, monkeypatch, sent_hashes):
    monkeypatch.setattr(page_text, "BROADCAST_HASHES", sent_hashes)

    def page(k):
        body = f"<div class=top><ul><li>Home<li>About us</ul></div><div><p>Story {k} &amp; more<br>of  it<p>Second &lt;part&gt; {k}</div><script>x='</p>'</script>"
        return (k, "http://site.example/" + str(k), f"<body>{body}<div class='comments'><p>Nice!</div></body>")

    article = "<nav>Menu</nav><article><h1>Title</h1><p>One\n two</p><aside>Ad</aside></article><footer>End</footer>"
    rows = [page(k) for k in range(8)] + [(8, None, article), (9, "", None), (9, "http://site.example/9", ""), (10, "http://[", "<p"), (11, None, "plain < text")]
    got = page_text.page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).select("row.page_id", "text").collect()
    assert len(got) == len(rows)
    texts = dict(map(tuple, got))
    assert texts[3] == "Story 3 & more of it\n\nSecond <part> 3"
    assert texts[8] == "Title\n\nOne two" and texts[9] == texts[10] == "" and texts[11] == "plain < text"


@pytest.mark.parametrize("sent_hashes", [page_text.BROADCAST_HASHES, 0], ids=["templates sent to all", "templates joined"])
def test_site_template_of_a_large_host(spark, monkeypatch, sent_hashes):
    monkeypatch.setattr(page_text, "BROADCAST_HASHES", sent_hashes)
    part = "<div><p>Closed on Monday</div>"
    rows = [(k, f"http://big.example/{k}", f"<body>{part if k < 6 else ''}<div><p>Story {k}</div>") for k in range(1000)]
    rows += [(k, f"http://other{k}.example/", f"<body>{part}<div><p>Story {k}</div>") for k in range(1000, 1006)]
    got = page_text.page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).select("row.page_id", "text").collect()
    assert sorted(map(tuple, got)) == [(k, f"Story {k}" if k < 1000 else f"Closed on Monday\n\nStory {k}") for k in range(1006)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p class=ad>Buy<p>One<p class='x ad'>Buy <b>now</b> or <button>later</button> today</p>Two", "One\n\nTwo"),
        ("<p>One <span class='cookie-notice'>We <i>use</i> cookies<br></span>two", "One two"),
        ("<h3 class=related>See also</h3><ul><li id=share>Send<li>One</ul><h2 id=related-work>Related work</h2>", "One\n\nRelated work"),
        ("<p><span class=ad>Buy</p><p>One", "One"),
        ("<span class=ad>Buy<div>now</div>here</span>One", "One"),
        ("<table><tr class=ad><td>Buy<td>now<tr><td>One</table><a id=share />Two", "One\n\nTwo"),
        ("<section id=related-work><p>One</section><section id='comments'><p>Nice</section><section class=related><p>Two</section>", "One"),
        ("<p title=\"a>One<p>Two", "One\n\nTwo"),
        ("<pre>x = 1 <span class='hljs-comment'># one</span></pre>", "x = 1 # one"),
    ],
)
def test_names_mark_small_elements_too(html, text):
    assert page_text.Page(f"<article>{html}</article>").text() == text


@pytest.mark.parametrize("part", ["<div>", "<div>a ", "<a ", "<a \"", "<!-- ", "<div><b class=ad>x"])
def test_pages_of_nested_or_broken_tags_take_linear_time(part):
    start = time.process_time()
    page_text.Page(part * (1_000_000 // len(part))).text()
    assert time.process_time() - start < 30


def test_an_unmarked_menu_goes_only_as_site_template(spark):
    menu = "<div><div><p>Start</p></div><div><p>Places</p></div></div>"
    rows = [(k, f"http://{'one' if k < 9 else f'h{k}'}.example/{k}", f"<body>{menu}<div><p>Story {k}</div>") for k in range(12)]
    got = page_text.page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).select("row.page_id", "text").collect()
    assert sorted(map(tuple, got)) == [(k, f"Story {k}" if k < 9 else f"Start\n\nPlaces\n\nStory {k}") for k in range(12)]


def test_quality_model_on_held_out_rows(spark):
    rows = [(k, prose(k, 40) if k % 2 else "$$$ ".join(prose(k, 40).split())) for k in range(400)] + [(None, None), (900, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)] + [(None, 1), (900, None)], "doc_id bigint, quality int")
    model = quality_model.train(docs, labels)
    got = quality_model.scored(docs, model).select("row.doc_id", quality_model.held_out(F.col("row.doc_id")).alias("out"), "score").collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    tested = [r for r in got if r.out and r.doc_id < 400]
    assert len(tested) > 40 and all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in tested)


def test_quality_model_reads_metadata(spark):
    rows = [(k, prose(k, 40), "good" if k % 2 else "bad", None) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, site string, year int")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    model = quality_model.train(docs, labels, metadata=("site", "year"))
    got = quality_model.scored(docs, model).where(quality_model.held_out(F.col("row.doc_id"))).select("row.doc_id", "score").collect()
    assert len(got) > 30 and all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in got)


def test_pair_sum_equals_all_pairs():
    rng = np.random.default_rng(1)
    model = quality_model.Model(0.1, rng.normal(size=9), rng.normal(size=(9, 3)))
    index, value = np.array([1, 4, 7]), np.array([0.5, 1.0, -2.0])
    pairs = sum(model.factors[a] @ model.factors[b] * x * y for i, (a, x) in enumerate(zip(index, value)) for b, y in list(zip(index, value))[i + 1 :])
    assert model.score(index, value) == pytest.approx(1 / (1 + np.exp(-(0.1 + model.weights[index] @ value + pairs))))


def test_archive_round_trip_and_lookup(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 5)
    monkeypatch.setattr(web_archive, "FILE_BLOCKS", 2)
    same = "<p>" + "é" * 60
    rows = [(k, f"http://h{k % 3}.example.org/p{k}?q=ä", f"page {k} " * 20) for k in range(40)]
    rows += [(50, "http://a.example/", same), (51, "http://a.example/", same), (52, None, same), (53, "http://[bad", None), (54, "x" * 900, ""), (None, "u\n v", same)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    index = web_archive.build_index(web_archive.write_archives(pages, str(tmp_path / "warc")))
    assert sum(f.blocks for f in index.files) >= 9 and len(index.files) >= 5
    got = web_archive.read_records(web_archive.lookup(index, pages), str(tmp_path / "warc")).collect()
    want = []
    for i, _, html in rows:
        data = (html or "").encode()
        revisit = html == same and i != 50
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", 50 if revisit else None))
    assert Counter(map(tuple, got)) == Counter(want)
    one = spark.createDataFrame([("http://a.example/",), ("http://unknown.example/",)], "url string")
    assert {r.page_id for r in web_archive.lookup(index, one).collect()} == {50, 51}


def test_archive_lookup_of_frequent_urls_ports_and_empty_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 4)
    monkeypatch.setattr(web_archive, "FILE_BLOCKS", 2)
    urls = ["http://b.example/x"] * 30 + ["http://b.example:8080/x", "https://b.example:443/x", "http://b.example/", "http://a.example/x", "http://c.example:bad/"]
    schema = "page_id int, url string, html string, key string, file string"
    pages = spark.createDataFrame([(k, u, prose(7, 60_000) if k == 3 else "", "x", "y") for k, u in enumerate(urls)], schema)
    index = web_archive.build_index(web_archive.write_archives(pages, str(tmp_path / "warc")))

    def found(url):
        return sorted(r.page_id for r in web_archive.lookup(index, spark.createDataFrame([(url,), (url,)], "url string")).collect())

    assert found("http://b.example/x") == [*range(30), 31]
    assert found("http://b.example:8080/x") == [30] and found("http://c.example:bad/") == [34] and found(None) == []
    none = web_archive.build_index(web_archive.write_archives(pages.limit(0), str(tmp_path / "none")))
    assert none.files == [] and web_archive.read_records(web_archive.lookup(none, pages), str(tmp_path / "none")).count() == 0
