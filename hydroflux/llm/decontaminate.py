"""Find benchmark questions in documents, also when their numbers or names were changed.

Numbers, names and units become typed placeholders, in benchmark items and documents alike.
Windows of five such words are hash-joined with those of the items, and so are windows with the
names left as words, since capitals don't always mark a name. Hits that keep their distance form
one copy. A copy counts if it shows 80 % of the item's windows and replaces each
slot value of the item consistently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroflux.llm.frames import packed, small_or_plain, table, text_key, text_of, unpacked, words_of

WINDOW = 5
COVERAGE = 0.8
#: Offsets between text and item this close belong to one copy (a value may have more words).
NEAR = 3

#: A number (of up to eight parts, as in a date or a price) or a word, with all marks and spaces before
#: it. Marks at the end of a text are a token too, so that no place of a text is read again and again.
TOKEN = r"[^\p{L}\p{N}]*+(?:\p{N}++(?:[.,:/]\p{N}++){0,7}+|\p{L}[\p{L}\p{M}]*+|\z)"

#: Words that are units when they follow a number.
UNITS = (
    "mm cm m km in ft yd mi mile miles g kg mg t lb lbs oz l ml s sec seconds min minutes h hour hours day days week "
    "weeks month months year years dollar dollars euro euros cent cents percent degrees meter meters metre metres"
).split()


def tokens_of(text: Column) -> Column:
    """The numbers and words of a text, each with the marks before it."""
    return F.filter(words_of(text, TOKEN), lambda t: t.rlike(r"[\p{L}\p{N}]"))


def _slotted() -> list[Column]:
    """Columns ``value`` (bare lower-case words) and ``slot`` (placeholders of numbers and names) of ``tokens``."""
    tokens = F.col("tokens")
    return [
        F.transform(tokens, lambda t: F.lower(F.regexp_replace(t, r"^[^\p{L}\p{N}]+", ""))).alias("value"),
        F.transform(
            tokens, lambda t, i: F.when(t.rlike(r"\p{N}$"), "<number>").when((i > 0) & t.rlike(r"^\p{Lu}"), "<name>")
        ).alias("slot"),
    ]


def _windows(df: DataFrame, *keys: str) -> DataFrame:
    """One row per window of five: its place ``at`` and its hashes in two forms.

    ``general`` has placeholders for names, ``close`` has them as lower-case words, so that it is
    the same in any spelling with capitals. Numbers and units are placeholders in both, except in
    ``close`` where fewer than two other words stand beside them.
    """
    df = df.select(*keys, *_slotted())
    unit = F.array(*(F.lit(u) for u in UNITS))
    df = df.select(*keys, "value", "slot", F.transform("value", lambda v, i: F.when(
        F.get("slot", i) == "<number>", "<number>"
    ).when((F.get("slot", i - 1) == "<number>") & F.array_contains(unit, v), "<unit>").otherwise(v)).alias("word"))
    df = df.select(*keys, "value", "word", F.transform("word", lambda w, i: F.coalesce(F.get("slot", i), w)).alias("kind"))
    places = F.when(F.size("kind") >= WINDOW, F.sequence(F.lit(0), F.size("kind") - WINDOW))
    df = df.select(*keys, "value", "word", "kind", F.explode(places).alias("at"))

    def hashed(words: str) -> Column:
        return F.xxhash64(*(F.get(words, F.col("at") + k) for k in range(WINDOW)))

    literal = sum((~F.get("word", F.col("at") + k).startswith("<")).cast("int") for k in range(WINDOW))
    close = F.when(literal >= 2, hashed("word")).otherwise(hashed("value"))
    return df.select(
        *keys, "kind", "at", hashed("kind").alias("general"), close.alias("close"),
        F.hash(F.get("value", "at")).alias("first"), F.hash(F.get("value", F.col("at") + WINDOW - 1)).alias("last"),
    )


def _either_form() -> Column:
    """One row per different hash of a window."""
    return F.explode(F.when(F.col("general") == F.col("close"), F.array("close")).otherwise(F.array("general", "close"))).alias("window")


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The items' windows with two literal words at least, in both forms, and how many each item has.

    Items without such a window, such as plain sums and lists of names, have all their windows in
    the ``close`` form. Items of fewer than five words have no window; see ``short_items``.
    """
    df = _windows(items.select(F.col(item_id).alias("item_id"), tokens_of(text_of(text)).alias("tokens")), "item_id")

    def slot(value: str, offset: int) -> Column:
        return F.when(F.get("kind", F.col("at") + offset).startswith("<"), F.col(value))

    literal = F.filter(F.slice("kind", F.col("at") + 1, WINDOW), lambda k: ~k.startswith("<"))
    df = df.withColumn("telling", F.size(literal) >= 2)
    df = df.withColumn("any_telling", F.max("telling").over(Window.partitionBy("item_id"))).where("telling or not any_telling")
    general = F.when(F.col("telling"), F.col("general")).otherwise(F.col("close"))
    df = df.select(
        "item_id", F.col("at").alias("item_at"), general.alias("general"), "close", slot("first", 0).alias("item_first"), slot("last", WINDOW - 1).alias("item_last")
    )
    df = df.distinct().withColumn("size", F.count("*").over(Window.partitionBy("item_id")))
    return df.select("item_id", "item_at", "item_first", "item_last", "size", _either_form())


def short_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Items of one to four words whose words stand in a document one after another, as ``leaked_items`` rows."""
    known = items.select("item_id", tokens_of(text_of("text")).alias("tokens")).where((F.size("tokens") > 0) & (F.size("tokens") < WINDOW))
    known = known.select("item_id", _slotted()[0])
    lengths = sorted(r[0] for r in known.select(F.size("value")).distinct().collect())
    known = known.select("item_id", F.xxhash64("value").alias("window")).distinct()
    df = docs.select(F.col(doc_id).alias("doc_id"), text_key(text_of(text)).alias("text_key"), tokens_of(text_of(text)).alias("tokens"))
    df = df.select("doc_id", "text_key", _slotted()[0]).select("doc_id", "text_key", F.posexplode("value").alias("at", "word"), "value")
    starts = F.array(*(F.when(F.col("at") + n <= F.size("value"), F.xxhash64(F.slice("value", F.col("at") + 1, n))) for n in lengths))
    hits = df.select("doc_id", "text_key", "at", F.explode(starts.cast("array<bigint>")).alias("window")).join(known, "window")
    first = hits.groupBy("doc_id", "text_key", "item_id").agg(F.min("at").cast("long").alias("first_word"))
    return first.select("*", F.lit(1.0).alias("coverage"), F.lit(False).alias("changed"))


def leaked_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it, items of a few words included.

    Columns as in ``leaked_questions``.
    """
    found = leaked_questions(docs, items, doc_id, text)
    few = items.where((F.size(tokens_of(text_of("text"))) > 0) & (F.size(tokens_of(text_of("text"))) < WINDOW))
    return found if few.isEmpty() else found.union(short_items(docs, items, doc_id, text))


def leaked_questions(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item of five words or more found in it.

    Columns: ``doc_id``, ``text_key`` (hash of the text, for rows that share an id), ``item_id``,
    ``first_word``, ``coverage`` (share of the item's windows) and ``changed`` (whether slot
    values differ from the item's). Null and empty texts have no leaks; repeated rows give one.
    """
    known = small_or_plain(benchmark_windows(items), 1_000_000)
    df = docs.select(F.col(doc_id).alias("doc_id"), text_key(text_of(text)).alias("text_key"), tokens_of(text_of(text)).alias("tokens"))
    hits = _windows(df, "doc_id", "text_key").select("doc_id", "text_key", "at", "first", "last", _either_form()).join(known, "window")
    copy = ["doc_id", "text_key", "item_id", "size"]
    slots = F.filter(
        F.array(F.struct(F.col("item_first").alias("item"), F.col("first").alias("doc")), F.struct(F.col("item_last").alias("item"), F.col("last").alias("doc"))),
        lambda s: s["item"].isNotNull(),
    )
    votes = hits.groupBy(*copy, (F.col("at") - F.col("item_at")).alias("diagonal")).agg(
        F.collect_set("item_at").alias("seen"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots")
    )
    along = Window.partitionBy(*copy).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > NEAR, F.lit(True))
    votes = votes.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(along))
    copies = votes.groupBy(*copy, "copy").agg(
        F.min("diagonal").cast("long").alias("first_word"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("seen")))) / F.col("size")).alias("coverage"),
        F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"),
    )
    values = F.size(F.array_distinct(F.transform("slots", lambda s: s["item"])))
    # One slot value stands for one replacement, but for one in five that chance hits may add.
    consistent = 5 * (F.size("slots") - values) <= values
    copies = copies.where((F.col("coverage") >= COVERAGE) & consistent)
    changed = F.exists("slots", lambda s: s["item"] != s["doc"])
    best = F.max_by(F.struct("first_word", "coverage", changed.alias("changed")), F.struct("coverage", -F.col("first_word")))
    return copies.groupBy("doc_id", "text_key", "item_id").agg(best.alias("best")).select("doc_id", "text_key", "item_id", "best.*")


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without a benchmark item in them, with their columns unchanged.

    Items of fewer than five words don't count: they also stand in texts that never saw the benchmark.
    """
    leaks = leaked_questions(docs, items).select(F.col("doc_id").alias("leaked_id"), F.col("text_key").alias("leaked_key")).distinct()
    df = packed(docs, own_id=docs["doc_id"], own_key=text_key(text_of(docs["text"])))
    same = F.col("own_id").eqNullSafe(F.col("leaked_id")) & (F.col("own_key") == F.col("leaked_key"))
    return unpacked(df.join(leaks, same, "left_anti"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaked_items(table(spark, root, "documents"), table(spark, root, "benchmark")).drop("text_key")
