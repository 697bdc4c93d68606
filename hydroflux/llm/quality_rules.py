"""Text quality rules kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document. Its measurement and one failure bit are stored, so
a filtering policy is a bit mask applied afterwards: new policies, and the effect of leaving a
rule out, need no second look at the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroflux.llm.frames import WORD, computed_once, packed, table, text_of, unpacked, words_of

WINDOW = 5

#: Rule name -> failure condition over the measurements. The position is the rule's bit; append only.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "stutter": "100 * n_stutter > 20 * n_words",
    "shouting": "2 * n_upper > word_chars",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutter", "n_upper", "n_lines")


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules; a document that fails any of them is rejected."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return bits(self.rules)


def bits(rules: tuple[str, ...]) -> int:
    """The bit mask of some rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


BASE = Policy("base", 1, ("too_few_words", "repeated_windows"))
STANDARD = Policy("standard", 1, tuple(RULES))


def _covered(places: str) -> Column:
    """Words covered by windows that start at the ascending word positions in ``places``."""
    ahead = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
    return F.aggregate(ahead, F.lit(0), lambda total, n: total + n)


def quality_ledger(docs: DataFrame, text: str = "text", ledger: str = "ledger") -> DataFrame:
    """All columns of ``docs`` and a struct column with the measurements and ``failures`` bits.

    A null text counts as empty: it has no words and fails ``too_few_words``. Each input row
    gives one output row, repeated rows included. An input column named like the ledger is
    replaced.
    """
    whole = F.col("body")
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD))
    df = packed(docs, body=text_of(docs[text])).select(
        "row",
        words_of(whole).alias("words"),
        lines.alias("lines"),
        F.length(F.regexp_replace(whole, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(whole, r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
    )

    def word(i: Column) -> Column:
        return F.get("words", i)

    windows = F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: F.xxhash64(*(word(i + k) for k in range(WINDOW)))
    )
    df = df.select(
        "row",
        "word_chars",
        "n_symbols",
        "n_upper",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w, i: (i > 0) & (w == word(i - 1)))).cast("long").alias("n_stutter"),
        F.when(F.size("words") >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    )
    # Only texts with an equal pair of windows are sorted to find where the pairs stand.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    kept = [c for c in df.columns if c != "windows"]
    order = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.select(*kept, F.when(repeats, order).alias("sorted"))

    def same(x: Column, j: Column) -> Column:
        return F.coalesce(F.get("sorted", j)["h"] == x["h"], F.lit(False))

    twice = F.filter("sorted", lambda x, j: same(x, j - 1) | same(x, j + 1))
    df = df.select(*kept, F.sort_array(F.transform(twice, lambda x: x["i"])).alias("places"))
    df = df.withColumn("n_repeat_words", F.coalesce(_covered("places"), F.lit(0)).cast("long"))
    failures = F.lit(0).cast("long")
    for k, rule in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)).cast("long"))
    entry = computed_once(F.struct(*MEASURES, failures.alias("failures"))).alias(ledger)
    return unpacked(df, entry, replace=(ledger,))


def passes(policy: Policy, ledger: str = "ledger") -> Column:
    """Whether a document passes every rule of the policy."""
    return F.col(ledger)["failures"].bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy, column: str = "ledger") -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    ``only`` is how many more documents the policy would keep without the rule. An empty
    ledger gives zeros.
    """
    failed = F.col(column)["failures"].bitwiseAND(F.lit(policy.mask))
    counts = []
    for rule in policy.rules:
        bit = bits((rule,))
        counts += [
            F.count_if(failed.bitwiseAND(F.lit(bit)) != 0).alias(f"{rule}_failed"),
            F.count_if(failed == bit).alias(f"{rule}_only"),
        ]
    total = ledger.agg(*counts)
    rows = [F.struct(F.lit(r).alias("rule"), F.col(f"{r}_failed").alias("failed"), F.col(f"{r}_only").alias("only")) for r in policy.rules]
    return total.select(F.inline(F.array(*rows)))


def good_documents(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The documents that pass the policy, with their columns unchanged."""
    judged = quality_ledger(docs, ledger="quality ledger")
    return judged.where(passes(policy, "quality ledger")).drop("quality ledger")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measurements and the standard policy's verdict for every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return quality_ledger(docs).select(
        "doc_id",
        "ledger.*",
        (~passes(BASE)).alias("base_failed"),
        passes(STANDARD).alias("kept"),
    )
