"""A quality score learned from preference pairs.

Of a good and a bad document, the good one is preferred. The probability of
that is the logistic function of the difference of their scores, and a score
is linear in a document's features, so fitting is logistic regression on
feature differences. All labelled documents take part, and a quantile of
their scores becomes the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entityflow.llm.shingles import text_slices, word_hashes
from entityflow.llm.tables import Scratch

# Pairs to compare at least, if there are as many.
PAIRS = 50_000
STEPS = 100
# Ranges in which scores are counted at a time.
BINS = 1024
THRESHOLD = 0.7

_BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>", b"|", b"!?", b".,;:", b"\n", b"()[]{}\"'/\\=_-+@~^`", bytes(range(128, 256))]
_CLASS_OF_BYTE = np.full(256, len(_BYTE_CLASSES), np.int64)
for _i, _class in enumerate(_BYTE_CLASSES):
    _CLASS_OF_BYTE[list(_class)] = _i
WORD_BUCKETS = 128
N_SHAPES = len(_BYTE_CLASSES) + 5
N_FEATURES = N_SHAPES + WORD_BUCKETS


def features(column: pa.Array) -> np.ndarray:
    """One row per text: shares of byte classes, repetition of words, word length and size, and shares of hashed words.

    Shares enter as square roots, which spreads the small ones. A text without
    words has zeros, and no other text has zeros only.
    """
    out = np.zeros((len(column), N_FEATURES))
    k = len(_BYTE_CLASSES)
    for first, data, offsets in text_slices(column):
        words, at, _ = word_hashes(data, offsets)
        kinds = _CLASS_OF_BYTE[data]
        again = np.zeros(len(words), bool)
        again[1:] = words[1:] == words[:-1]
        for row, (a, b, i, j) in enumerate(zip(offsets[:-1], offsets[1:], at[:-1], at[1:], strict=True), first):
            if i == j:
                continue
            own = words[i:j]
            pairs = own[1:] * np.uint64(3) + own[:-1]
            out[row, :k] = np.bincount(kinds[a:b], minlength=k + 1)[:k] / (b - a)
            out[row, N_SHAPES:] = np.bincount((own % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=WORD_BUCKETS) / (j - i)
            out[row, k:N_SHAPES] = (
                again[i + 1 : j].mean() if j > i + 1 else 0,
                1 - len(np.unique(pairs)) / len(pairs) if len(pairs) else 0,
                1 - len(np.unique(own)) / (j - i),
                min(1, (b - a) / (j - i) / 20),
                min(1, np.log1p(j - i) / 10) ** 2,
            )
    return np.sqrt(out).astype(np.float32)


@dataclass
class Ranker:
    """Linear score over standardised features, moved so that the threshold falls on ``THRESHOLD``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores of :func:`features`; a text without words is worth nothing."""
        raw = (x - self.mean) / self.scale @ self.weights - self.cut
        scores = 1 / (1 + np.exp(-np.clip(raw + np.log(THRESHOLD / (1 - THRESHOLD)), -50, 50)))
        return np.where(x.any(axis=1), scores, 0.0)


def _one_sided(good: bool) -> Ranker:
    """Without documents of both kinds there is nothing to compare: every score is on the side of the kind there is."""
    return Ranker(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), -1.0 if good else 1.0)


def _pairs(rows: DataFrame, sizes: dict[int, int], wanted: int) -> DataFrame:
    """``better, worse``: row numbers of good and bad documents.

    Every document is in a pair. The rows of the larger kind get one partner
    each, or more of them while there are fewer than ``wanted`` pairs.
    """
    larger, smaller = sorted(sizes, key=lambda kind: (-sizes[kind], kind))
    # Places within a kind: counted per partition first, so no task sorts all rows.
    part = F.shiftright("row", 33).alias("part")
    held = rows.select("row", "label", part)
    counts = held.groupBy("label", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("label").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("label", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("label", "part").orderBy("row")) - 1
    placed = held.withColumn("within", within).join(starts, ["label", "part"]).withColumn("place", F.col("start") + F.col("within"))
    partners = min(sizes[smaller], -(-wanted // sizes[larger]))
    step = sizes[smaller] // partners
    others = F.explode(F.sequence(F.lit(0), F.lit(partners - 1))).alias("k")
    ours = placed.where(F.col("label") == larger).select(F.col("row").alias("ours"), "place", others)
    ours = ours.select("ours", ((F.col("place") + F.col("k") * step) % sizes[smaller]).alias("place"))
    theirs = placed.where(F.col("label") == smaller).select(F.col("row").alias("theirs"), "place")
    better, worse = ("ours", "theirs") if larger == 1 else ("theirs", "ours")
    return ours.join(theirs, "place").select(F.col(better).alias("better"), F.col(worse).alias("worse"))


def _value_between(scores: DataFrame, below: int) -> float:
    """A value with ``below`` of the scores under it, and the others above, as far as equal ones allow.

    Counts the scores in ever narrower ranges, so they are neither sorted nor collected.
    """
    low, high = scores.agg(F.min("raw"), F.max("raw")).first()
    under = 0
    while True:
        width = (high - low) / BINS
        if low + width <= low:
            return low
        place = F.least(F.floor((F.col("raw") - low) / width), F.lit(BINS - 1)).alias("bin")
        inside = scores.where(F.col("raw").between(low, high)).groupBy(place)
        bins = sorted(inside.agg(F.count(F.lit(1)).alias("n"), F.min("raw").alias("low"), F.max("raw").alias("high")).collect())
        for i, (_, n, first, last) in enumerate(bins):
            if under + n == below and i + 1 < len(bins):
                return (last + bins[i + 1]["low"]) / 2
            if under + n > below:
                break
            under += n
        if first == last:
            return last
        low, high = first, last


def train(measured: DataFrame, pairs: int = PAIRS, penalty: float = 1e-3) -> Ranker:
    """Fits the scores to good-bad pairs of all rows; the cut leaves as many rows below it as there are bad ones.

    ``measured`` is a landed table of ``row`` (numbers given by Spark's
    ``monotonically_increasing_id``), ``label`` (1 or 0) and ``x``, the :func:`features`.
    """
    sizes = {r["label"]: r["count"] for r in measured.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return _one_sided(good=0 not in sizes)
    spread = measured.select(Summarizer.metrics("mean", "std").summary(array_to_vector("x")).alias("s")).select("s.mean", "s.std").first()
    mean, scale = spread["mean"].toArray(), np.maximum(spread["std"].toArray(), 1e-3)

    def side(name: str) -> DataFrame:
        return measured.select(F.col("row").alias(name), F.col("x").alias(f"x_{name}"))

    met = _pairs(measured, sizes, pairs).join(side("better"), "better").join(side("worse"), "worse")
    # The fit needs two classes: "the first is better" for one half of the pairs, "the second is" for the other.
    turned = (F.xxhash64("better", "worse") % 2 == 0).cast("int")

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            better, worse = (_matrix(batch.column(x)) for x in ("x_better", "x_worse"))
            sign = 1 - 2 * batch.column("turned").to_numpy()
            yield pa.RecordBatch.from_arrays([_lists((better - worse) / scale * sign[:, None]), pa.array((sign + 1) / 2)], ["d", "first"])

    compared = met.select("x_better", "x_worse", turned.alias("turned")).mapInArrow(differences, "d array<double>, first double")
    regression = LogisticRegression(featuresCol="d", labelCol="first", fitIntercept=False, standardization=False, regParam=penalty, maxIter=STEPS)
    weights = regression.fit(compared.select(array_to_vector("d").alias("d"), "first")).coefficients.toArray()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array((_matrix(batch.column("x")) - mean) / scale @ weights)], ["raw"])

    return Ranker(mean, scale, weights, _value_between(measured.select("x").mapInArrow(scored, "raw double"), sizes[0]))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, N_FEATURES).astype(np.float64)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * N_FEATURES
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def fit(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "quality") -> Ranker:
    """A ranker from all ``labels``, which mark ids 1 (good) or 0 (bad); other values are ignored.

    Texts are measured where they are read, and only their features meet the labels.
    """
    marked = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    ids = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).where("_id is not null")
    id_type = ids.schema["_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), _lists(x)], ["_id", "x"])

    scratch = Scratch(documents.sparkSession, "quality_ranker")
    try:
        met = ids.mapInArrow(measure, f"_id {id_type}, x array<float>").join(marked, "_id")
        return train(scratch.land(met.select(F.monotonically_increasing_id().alias("row"), "label", "x"), "features"))
    finally:
        scratch.remove()


def rank(documents: DataFrame, ranker: Ranker, text: str = "text") -> DataFrame:
    """Adds ``quality_score`` (0 to 1, higher is better) for every whole text, in place of any column of that name.

    Null and empty texts, and others without words, score 0. Equal texts score alike, repeated rows stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranker)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.score(features(pa.array(batch, pa.large_string(), from_pandas=True))))

    return documents.withColumn("quality_score", scored(F.col(text)))
