"""Find licence phrases, notices and full licence texts in documents by diagonal voting.

Every window of neighbouring words in a text is looked up among the windows of all templates: two
words for phrases and notices, five for full texts. A window at text word p that stands at template
word t votes for diagonal p - t. An exact copy puts all its votes on one diagonal; a copy with some
words more or less spreads them over neighbouring diagonals, which are merged before the span is
verified: it must show most of the template's windows, in the template's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroflux.llm.frames import small_or_plain, table, text_key, text_of, words_of
from hydroflux.llm.license_texts import FULL_TEXTS

#: Runs of ASCII letters and digits and of any character beyond ASCII.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Short phrases that label a text wherever their words stand one after another: phrase, label.
PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)

#: Notices that may be slightly altered: wording, label.
NOTICES = (
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("subject to the terms of the mozilla public license v 2 0", "mpl-2.0"),
    ("this is free and unencumbered software released into the public domain", "public-domain"),
)

#: Words in a window of a phrase or notice, and of a full text.
PAIR, LONG = 2, 5
#: Diagonals this close belong to one copy, by words in a window: full texts name their holders at length.
NEAR = {PAIR: 2, LONG: 8}
#: Share of a template's windows that an altered copy must show.
COVERAGE = 0.8
#: A copy may step back in the template once in so many matches.
STEPS = 50
_MARKER = -1


def templates(spark: SparkSession, phrases=PHRASES, notices=NOTICES, full_texts=FULL_TEXTS) -> DataFrame:
    """Template table: ``template`` (number), ``label``, ``base`` (exact phrase), ``window`` (words) and ``wording``."""
    rows = [(label, k == 0, LONG if k == 2 else PAIR, wording) for k, part in enumerate((phrases, notices, full_texts)) for wording, label in part]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "template int, label string, base boolean, window int, wording string")


def _windows(words: str, size: int) -> Column:
    """A hash of each word with its followers; the last ones have too few of them and match nothing."""
    return F.transform(words, lambda w, i: F.xxhash64(F.lit(size), w, *(F.get(words, i + k) for k in range(1, size))))


def license_spans(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Verified spans per document and template, and one marker row (template -1) per document.

    Columns: ``doc_id``, ``text_key``, ``n_words``, ``template``, ``label``, ``base``,
    ``first_word`` and ``last_word`` (starts of exact copies for phrases, of the span else),
    ``places`` (exact copies), ``coverage`` (share of the template's windows present).
    Templates have a window of words at least. Rows that repeat an id and its text share their rows
    here; the marker row's ``places`` counts them.
    """
    marks = known.select("template", "label", "base", "window", words_of(F.lower("wording"), LICENSE_WORD).alias("w"))
    hashes = F.when(F.col("window") == PAIR, _windows("w", PAIR)).otherwise(_windows("w", LONG))
    size = F.size("w") - F.col("window") + 1
    marks = marks.select("template", "label", "base", "window", size.alias("size"), F.posexplode(hashes).alias("at", "hash")).where("at < size")
    marker = known.sparkSession.createDataFrame(
        [(_MARKER, None, False, PAIR, 1, 0, _MARKER)], "template int, label string, base boolean, window int, size int, at int, hash bigint"
    )
    words = docs.select(
        F.col(doc_id).alias("doc_id"),
        text_key(text_of(text)).alias("text_key"),
        words_of(F.lower(text_of(text)), LICENSE_WORD).alias("words"),
    )
    n_words = F.size("words").cast("long")
    # Both kinds of windows one after the other; their places start anew with the second kind.
    both = F.concat(_windows("words", PAIR), _windows("words", LONG), F.array(F.lit(_MARKER).cast("long")))
    windows = words.select("doc_id", "text_key", n_words.alias("n_words"), F.posexplode(both).alias("place", "hash"))
    hits = windows.join(small_or_plain(marks.union(marker), 1_000_000), "hash")
    pos = (F.col("place") % F.greatest("n_words", F.lit(1))).cast("int")
    doc = ["doc_id", "text_key", "n_words"]
    template = ["template", "label", "base", "window", "size"]
    votes = hits.groupBy(*doc, *template, (pos - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("seen"), F.count("*").alias("rows")
    )
    along = Window.partitionBy(*doc, "template").orderBy("diagonal")
    near = F.when(F.col("window") == LONG, NEAR[LONG]).otherwise(NEAR[PAIR])
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > near, F.lit(True))
    votes = votes.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(along))
    exact = F.size("seen") == F.col("size")
    start = F.when(exact | ~F.col("base"), F.col("diagonal")).cast("long")
    # Matches as places in the text and in the template.
    matches = F.transform("seen", lambda at: F.struct((at + F.col("diagonal")).alias("pos"), at.alias("at")))
    spans = votes.groupBy(*doc, *template, "copy").agg(
        F.min(start).alias("first_word"),
        F.max(start).alias("last_word"),
        F.when(F.col("template") == _MARKER, F.max("rows")).otherwise(F.count_if(exact)).alias("places"),
        F.array_sort(F.flatten(F.collect_list(F.when(~F.col("base"), matches)))).alias("matches"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("seen")))) / F.col("size")).alias("coverage"),
    )
    back = F.filter("matches", lambda m, i: m["at"] < F.get("matches", i - 1)["at"])
    altered = (F.col("coverage") >= COVERAGE) & (F.size(back) * STEPS <= F.size("matches"))
    return spans.where(F.when(F.col("base"), F.col("places") > 0).otherwise(altered)).drop("window", "size", "copy", "matches")


def license_labels(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the labels of its licence phrases and notices.

    A null text is empty and has no labels; repeated rows are repeated in the result.
    ``score`` is the coverage of the best verified span, 0 without one.
    """
    real = F.col("template") != _MARKER
    base = F.col("base")
    found = license_spans(docs, known, doc_id, text).groupBy("doc_id", "text_key", "n_words").agg(
        F.coalesce(F.sum(F.when(base, F.col("places"))), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("last_word"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.coalesce(F.max(F.when(real, F.col("coverage"))), F.lit(0.0)).alias("score"),
        F.max(F.when(~real, F.col("places"))).cast("int").alias("rows"),
    )
    return found.withColumn("row", F.explode(F.array_repeat(F.lit(0), F.col("rows")))).drop("row", "rows", "text_key")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, from the built-in phrases, notices and full texts."""
    return license_labels(table(spark, root, "documents"), templates(spark))
