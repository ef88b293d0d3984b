"""Quality scores by kernel ridge regression on document statistics.

A text becomes some twenty figures on its letters, signs, lines and repetitions.
Random Fourier features approximate a Gaussian kernel on them, so fitting needs
only the sums of products of those features: each task adds up its own, and the
driver solves a system of fixed size. Isotonic regression turns the fitted values
into probabilities.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.llm.common import (
    free_name, map_batches, stored, summed_arrays, table, text_bytes, with_new_columns,
)

FEATURES = 384
RIDGE = 1e-3
UPPER, LOWER, DIGITS, SPACES = bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b" \t\n\r\x0b\x0c"
POINTS = b".,;:'\"-()?"
SIGNS = bytes(c for c in range(33, 127) if c not in UPPER + LOWER + DIGITS + POINTS)
NOT_ASCII = bytes(range(128, 256))
STATISTICS = 20


def _share(text: bytes, kind: bytes) -> float:
    return 1 - len(text.translate(None, kind)) / max(len(text), 1)


def text_statistics(text: bytes | None) -> list[float]:
    """Size, letter and sign shares, repetition, and the worst line's shares. A NULL text counts as empty."""
    text = text or b""
    words = text.split()
    count = max(len(words), 1)
    lines = [line for line in text.split(b"\n") if len(line) >= 20] or [text]
    upper, signs = [_share(line, UPPER) for line in lines], [_share(line, SIGNS) for line in lines]
    variety = [len(set(w)) / len(w) for w in map(bytes.split, lines) if len(w) >= 8]
    return [
        np.log1p(len(text)), np.log1p(len(words)), _share(text, UPPER), _share(text, DIGITS), _share(text, SPACES),
        _share(text, NOT_ASCII), _share(text, POINTS), _share(text, SIGNS), _share(text, b"!"), _share(text, b"|"),
        len(set(words)) / count, sum(map(operator.eq, words, words[1:])) / count, min(len(text) / count, 100.0),
        np.log1p(len(lines)), len(set(lines)) / len(lines), max(upper), max(signs), min(variety, default=1.0),
        sum(u > 0.5 for u in upper) / len(lines), sum(s > 0.08 for s in signs) / len(lines),
    ]


@dataclass
class QualityModel:
    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # fitted values in ascending order, and the probability at each
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of the standardised statistics, and a constant."""
        rng = np.random.default_rng(6)
        directions = rng.normal(scale=0.22, size=(STATISTICS, FEATURES))
        shifts = rng.uniform(0, 2 * np.pi, FEATURES)
        z = np.clip((statistics - self.means) / self.scales, -8, 8)
        waves = np.cos(z @ directions + shifts) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(z), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.calibrated)


def _statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))],
                                             ["id", "statistics"])

    return map_batches(docs.select(F.col(id_col).cast("string").alias("id"), text_bytes(text_col)), measure,
                       "id string, statistics array<double>")


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality") -> QualityModel | None:
    """Learn from the documents that ``labels`` marks 1 (good) or 0; None if there is no such document."""
    marks = labels.select(F.col(id_col).cast("string").alias("id"), F.col(label_col).cast("double").alias("label"))
    known = stored(_statistics(docs, id_col, text_col).join(marks.dropna(), "id").select("statistics", "label"),
                   "text-statistics")
    moments = known.agg(F.count(F.lit(1)), *[f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop)
                                             for i in range(STATISTICS)]).first()
    if not moments[0]:
        return None
    means, scales = np.array(moments[1:], float).reshape(2, STATISTICS)
    model = QualityModel(means, np.maximum(scales, 1e-6), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(np.array(batch.column(0).to_pylist()))
            total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()),
                                          pa.array(list(total), pa.list_(pa.float64()))], ["row", "values"])

    parts = map_batches(known.select("statistics", "label"), products, "row int, values array<double>")
    sums = np.array([r["values"] for r in summed_arrays(parts, "row").orderBy("row").collect()])
    penalty = RIDGE * np.eye(FEATURES + 1)
    model.weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])
    model.raw, model.calibrated = _calibration(known, model)
    return model


def _calibration(known: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of the labels on fitted values, grouped to thousandths so that its input is bounded."""
    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.features(np.array(batch.column(0).to_pylist())) @ model.weights
            yield pa.RecordBatch.from_arrays([pa.array(np.clip(values, -1, 2).round(3)), batch.column(1)],
                                             ["value", "label"])

    bins = (map_batches(known.select("statistics", "label"), fitted, "value double, label double")
            .groupBy("value").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight")))
    curve = IsotonicRegression(featuresCol="value", weightCol="weight").fit(bins)
    return curve.boundaries.toArray(), np.clip(curve.predictions.toArray(), 0, 1)


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text",
                  score_out: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good in a new column; 1 for all if there is no model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[bytes | None]) -> list[pa.Array]:
        if shared.value is None or not texts:
            return [pa.array(np.ones(len(texts)))]
        return [pa.array(shared.value.score(np.array([text_statistics(t) for t in texts])))]

    return with_new_columns(docs, text_col, {score_out: "double"}, score)


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least_score: float = 0.5) -> DataFrame:
    """``docs`` without those that are likelier bad than good by what ``labels`` marks."""
    score = free_name(docs, "quality_score")
    scored = score_quality(docs, fit_quality_model(docs, labels, id_col, text_col), text_col, score)
    return scored.filter(F.col(score) >= least_score).select(docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels; the rest is held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_quality_model(docs.filter(~held_out), table(spark, data_dir, "labels"))
    return (score_quality(docs.withColumn("held_out", held_out), model).drop("text")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
