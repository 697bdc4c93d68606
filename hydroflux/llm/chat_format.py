"""Conversations as training text with marked turns, attachment placeholders and a loss mask.

A turn's content is a list of typed parts. One visitor flattens them in order: text is escaped,
an image, audio clip or document becomes a placeholder, with its reference and the number of
tokens it expands to recorded beside the text. Control strings inside a text are escaped so
that markers stand only where the template puts them, and reading back restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydroflux.llm.frames import text_of

START, END = "<|im_start|>", "<|im_end|>\n"

#: Kind of attachment -> units of its ``size`` that make one token: pixels, milliseconds, pages.
UNITS_PER_TOKEN = {"image": 784.0, "audio": 40.0, "document": 1 / 512}

PARTS = "array<struct<kind:string,text:string,ref:string,size:bigint>>"


def escaped(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ..., so that ``<|`` never remains."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """Exactly undo ``escaped``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _role(line: Column) -> Column:
    parts = F.transform(F.split(line, r"\\\\", -1), lambda p: F.replace(p, F.lit("\\n"), F.lit("\n")))
    return F.array_join(parts, "\\")


def text_part(text: Column) -> Column:
    """A content list that holds one text."""
    empty = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), empty.alias("ref"), empty.alias("size"))).cast(PARTS)


def _flattened(parts: Column) -> Column:
    """A turn's parts as one text: escaped text and a placeholder per attachment.

    Neighbouring texts are joined before they are escaped, so that no marker arises where they meet.
    Kinds without a rule count as text.
    """
    def visit(seen: Column, part: Column) -> Column:
        placeholder = F.concat(seen["done"], escaped(seen["text"]), F.lit("<|"), part["kind"], F.lit("|>"))
        return F.when(part["kind"].isin(*UNITS_PER_TOKEN), F.struct(placeholder.alias("done"), F.lit("").alias("text"))).otherwise(
            F.struct(seen["done"].alias("done"), F.concat(seen["text"], text_of(part["text"])).alias("text")))

    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, nothing, visit, lambda seen: F.concat(seen["done"], escaped(seen["text"])))


def _tokens(part: Column) -> Column:
    per = F.create_map(*(F.lit(x) for pair in UNITS_PER_TOKEN.items() for x in pair))
    return F.ceil(F.coalesce(part["size"], F.lit(0)) / per[part["kind"]])


def format_conversations(turns: DataFrame, parts: Column, conv_id: str = "conv_id", turn: str = "turn", role: str = "role") -> DataFrame:
    """One row per conversation: its text, what of it is trained on, and its attachments.

    ``parts`` gives a turn's content (type ``PARTS``; null: empty). Returns the id, ``formatted``,
    ``loss`` (spans of assistant content as 0-based ``start`` and ``length`` in code points) and
    ``attachments`` (``kind``, ``ref``, ``tokens`` in the order of their placeholders). Turns
    stand in order of ``turn``, nulls first; ties by role and content. Repeated rows stay.
    """
    content = F.coalesce(parts, F.array().cast(PARTS))
    df = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), text_of(role).alias("role"), content.alias("parts")
    )
    df = df.select(
        "conv_id",
        "turn",
        "role",
        F.concat(F.lit(START), escaped(_one_line(F.col("role"))), F.lit("\n")).alias("head"),
        _flattened(F.col("parts")).alias("body"),
        F.transform(
            F.filter("parts", lambda p: p["kind"].isin(*UNITS_PER_TOKEN)),
            lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens")),
        ).alias("attached"),
    )
    whole = F.concat("head", "body", F.lit(END))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "body", "attached").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("at", F.coalesce(F.sum(F.length(whole)).over(before), F.lit(0)).cast("long"))
    trained = F.col("role") == "assistant"
    turn_row = F.struct("at", whole.alias("whole"), trained.alias("trained"), F.length("head").alias("head"), F.length("body").alias("body"), "attached")
    df = df.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn_row)).alias("t"))
    return df.select(
        "conv_id",
        F.array_join(F.transform("t", lambda t: t["whole"]), "").alias("formatted"),
        F.transform(
            F.filter("t", lambda t: t["trained"]),
            lambda t: F.struct((t["at"] + t["head"]).alias("start"), t["body"].cast("long").alias("length")),
        ).alias("loss"),
        F.flatten(F.transform("t", lambda t: t["attached"])).alias("attachments"),
    )


def read_parts(body: Column) -> Column:
    """A turn's formatted content as an array of ``kind`` and ``text``; attachments have a null text.

    Neighbouring texts come back as one. The references and token counts of the attachments stand in
    ``attachments``, in the same order.
    """
    kinds = "|".join(UNITS_PER_TOKEN)
    pieces = F.filter(F.split(body, rf"(?=<\|)|(?<=<\|(?:{kinds})\|>)", -1), lambda p: p != "")
    return F.transform(pieces, lambda p: F.when(
        p.startswith("<|"), F.struct(F.regexp_replace(p, r"[<|>]", "").alias("kind"), F.lit(None).cast("string").alias("text"))
    ).otherwise(F.struct(F.lit("text").alias("kind"), unescaped(p).alias("text"))))


def read_turns(formatted: Column | str, parts: bool = False) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``, or ``role`` and ``parts``."""
    whole = F.split(formatted, r"<\|im_end\|>\n", -1)
    turns = F.transform(F.slice(whole, 1, F.size(whole) - 1), lambda t: F.substring(t, len(START) + 1, 2**31 - 1))

    def turn(t: Column) -> Column:
        line = F.substring_index(t, "\n", 1)
        text = F.substr(t, F.length(line) + 2)
        content = read_parts(text).alias("parts") if parts else unescaped(text).alias("text")
        return F.struct(_role(unescaped(line)).alias("role"), content)

    return F.transform(turns, turn)


def loss_text(formatted: Column | str, loss: Column | str) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    whole = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substr(whole, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text turns and describe what reading them back gives."""
    df = format_conversations(turns, text_part(F.col("text")))
    df = df.select("conv_id", "formatted", read_turns("formatted").alias("turns"), loss_text("formatted", "loss").alias("trained"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
