"""A factorisation machine that scores text quality from words, structure and size.

Each pair of features interacts through the product of their low-rank vectors. The sum over all
pairs equals half the difference between the square of the sums and the sum of the squares, so
a text is scored in time linear in its features.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroflux.llm.frames import packed, table, text_of

#: Labelled rows that training takes at most; it is the only part that doesn't see all rows.
SAMPLE = 6000
WORDS = 1 << 15
FACTORS = 8
EPOCHS = 8
THRESHOLD = 0.3

_SYMBOLS = b"#*$%&|<>!@^~=_{}[]\\/"
#: Places for hashed metadata, behind the statistics.
METADATA = 1 << 12
#: Structure statistics and size, each a feature of its own behind the hashed words.
STATISTICS = ("size", "symbols", "capitals", "digits", "variety", "stutter", "word_length", "line_length", "line_variety", "one")


@dataclass(frozen=True)
class Model:
    """Bias, linear weights (features), factors (features x rank) and the metadata columns it reads."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        """Likelihood of good quality, between 0 and 1."""
        part = self.factors[index] * value[:, None]
        pairs = 0.5 * float((part.sum(axis=0) ** 2 - (part**2).sum(axis=0)).sum())
        margin = self.bias + float(self.weights[index] @ value) + pairs
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, margin))))


def features(text: str, metadata: Iterable[str] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a whole text: hashed words, the statistics, then hashed metadata."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    n = max(1, len(words))
    codes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    index, counts = np.unique(codes & (WORDS - 1), return_counts=True)
    value = np.sqrt(counts / n)
    lines = [x for x in data.split(b"\n") if x.strip()]
    size = max(1, len(data))
    capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = len(data) - len(data.translate(None, b"0123456789"))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    statistics = [
        math.log1p(len(words)) / 10,
        min(2.0, symbols / n),
        min(1.0, 3 * capitals / size),
        min(1.0, 5 * digits / size),
        len(index) / n,
        float((codes[1:] == codes[:-1]).mean()) if len(codes) > 1 else 0.0,
        min(2.0, size / n / 10),
        min(2.0, math.log1p(size / max(1, len(lines))) / 5),
        len(set(lines)) / max(1, len(lines)),
        1.0,
    ]
    first = WORDS + len(STATISTICS)
    more = sorted({first + zlib.crc32(m.encode("utf-8", "replace")) % METADATA for m in metadata})
    return np.r_[index.astype(np.int64), WORDS + np.arange(len(STATISTICS)), np.array(more, np.int64)], np.r_[value, statistics, np.ones(len(more))]


def _metadata(docs: DataFrame, columns: Iterable[str]) -> Column:
    """``name=value`` of each column that has a value."""
    pairs = (F.concat(F.lit(f"{c}="), docs[f"`{c}`"].cast("string")) for c in columns)
    return F.filter(F.array(*pairs).cast("array<string>"), lambda m: m.isNotNull())


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 5, metadata: tuple[str, ...] = ()) -> Model:
    """Fit by adaptive gradient steps on the log loss; without rows every score is 0.5."""
    rng = np.random.default_rng(seed)
    size = WORDS + len(STATISTICS) + (METADATA if metadata else 0)
    bias, weights, factors = 0.0, np.zeros(size), rng.normal(0, 0.01, (size, FACTORS))
    bias_sum, weight_sum, factor_sum = 1e-2, np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
    for _ in range(EPOCHS):
        for k in rng.permutation(len(rows)):
            index, value, label = rows[k]
            part = factors[index] * value[:, None]
            total = part.sum(axis=0)
            margin = bias + weights[index] @ value + 0.5 * ((total**2).sum() - (part**2).sum())
            slope = 1 / (1 + math.exp(-max(-30.0, min(30.0, margin)))) - label
            bias_sum += slope**2
            bias -= 0.1 * slope / math.sqrt(bias_sum)
            step = slope * value + 1e-5 * weights[index]
            weight_sum[index] += step**2
            weights[index] -= 0.1 * step / np.sqrt(weight_sum[index])
            step = slope * value[:, None] * (total - part) + 1e-5 * factors[index]
            factor_sum[index] += step**2
            factors[index] -= 0.05 * step / np.sqrt(factor_sum[index])
    return Model(float(bias), weights, factors, metadata)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, metadata: tuple[str, ...] = ()) -> Model:
    """Fit on at most ``sample`` labelled documents outside the held-out fifth.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0, 1; null:
    not labelled). The rows are those whose ids have the smallest hashes, so reruns agree.
    ``metadata`` names columns of ``docs`` whose values are features too.
    """
    known = labels.where("quality is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    df = docs.select("doc_id", text_of("text").alias("text"), _metadata(docs, metadata).alias("metadata")).join(F.broadcast(known), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py(), m.as_py()) for t, m in zip(batch["text"], batch["metadata"])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([i.astype(np.int32).tobytes() for i, _ in found], pa.binary()),
                    pa.array([v.astype(np.float32).tobytes() for _, v in found], pa.binary()),
                    batch["quality"].cast(pa.int32()),
                ],
                ["doc_id", "index", "value", "quality"],
            )

    kind = df.schema["doc_id"].dataType.simpleString()
    rows = df.mapInArrow(run, f"doc_id {kind}, index binary, value binary, quality int").orderBy("doc_id", "index", "value").limit(sample)
    return fit([(np.frombuffer(r["index"], np.int32), np.frombuffer(r["value"], np.float32).astype(float), r["quality"]) for r in rows.toLocalIterator()], metadata=tuple(metadata))


def scored(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``row`` (all input columns as a struct) and the ``score`` of each whole text (null: empty).

    ``docs`` also has the metadata columns that the model was trained with.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    df = packed(docs, text=text_of(docs[text]), metadata=_metadata(docs, model.metadata))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(*features(t.as_py(), m.as_py())) for t, m in zip(batch["text"], batch["metadata"])]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(scores, pa.float64())], ["row", "score"])

    return df.mapInArrow(run, f"row {df.schema['row'].dataType.simpleString()}, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Learn quality from the labels and score every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = train(docs, table(spark, root, "labels").select("doc_id", "quality"))
    df = scored(docs, model).select("row.doc_id", "score")
    return df.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
