"""Learned document quality: kernel ridge regression on text statistics, calibrated.

Each text is reduced to a few statistics. Random Fourier features approximate a
Gaussian kernel over them, so that ridge regression on the features is a smooth
non-linear model. Every partition sums its part of the normal equations; the driver
adds and solves them. Isotonic regression turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATISTICS = (
    "log_bytes", "lower", "upper", "digits", "blanks", "lines", "stops", "clutter", "bars", "exclamations", "beyond_ascii",
    "word_bytes", "new_words", "new_lines",
)
BYTE_GROUPS = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".,;:'\"()-", b"#*$%&<>@=_~^\\/{}[]+",
    b"|", b"!?", bytes(range(128, 256)),
]


def text_statistics(raw: bytes) -> list[float]:
    """``STATISTICS`` of a whole UTF-8 text: mostly shares of its bytes."""
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    size = max(len(raw), 1)
    shares = [float(counts[np.frombuffer(g, np.uint8)].sum()) / size for g in BYTE_GROUPS]
    return [
        float(np.log1p(len(raw))), *shares, (size - shares[3] * size) / max(len(words), 1),
        len(set(words)) / max(len(words), 1), len(set(lines)) / max(len(lines), 1),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` of every document; a null text counts as empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [text_statistics(t or b"") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(rows, docs.select("doc_id").schema.add("stats", T.ArrayType(T.DoubleType())))


def matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(len(column), -1)


def partition_sums(rows: DataFrame, summed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum of ``summed(stats, label)`` over all rows; one array per partition reaches the driver."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = reduce(np.add, (summed(matrix(b.column(0)), matrix(b.column(1))[:, 0]) for b in batches if b.num_rows), 0)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([list(total.shape)])], ["sums", "shape"])

    parts = rows.select("stats", "label").mapInArrow(sums, "sums binary, shape array<long>").collect()
    return sum(np.frombuffer(p.sums).reshape(p.shape) for p in parts) if parts else None


@dataclass
class QualityModel:
    """Scores statistics from 0 to 1; see :func:`fit_quality`."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    raw_levels: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features, and a constant."""
        waves = np.cos((stats - self.mean) / self.scale @ self.waves + self.phase) * np.sqrt(2 / len(self.phase))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), self.raw_levels, self.levels), 0, 1)


def fit_quality(
    labelled: DataFrame,
    features: int = 384,
    width: float = 4.0,
    ridge: float = 1e-3,
    most_rows: int = 500_000,
    partitions: int = 16,
    seed: int = 11,
) -> QualityModel | None:
    """Fit on rows with ``stats`` and ``label`` (0 or 1); None if there are none.

    At most about ``most_rows`` rows, chosen by hash, are used; the model has few
    parameters and gains nothing from more. ``width`` is the kernel's width in standard
    deviations. ``labelled`` should be a written table: it is read three times.
    """
    labelled = labelled.where("label IS NOT NULL").select("stats", F.col("label").cast("double").alias("label"))
    share = min(1.0, most_rows / max(labelled.count(), 1))
    used = labelled.where(F.pmod(F.xxhash64("stats"), F.lit(1_000_000)) < int(share * 1_000_000)).coalesce(partitions)
    moments = partition_sums(used, lambda x, y: np.stack([np.full(x.shape[1], len(x)), x.sum(0), (x * x).sum(0)]))
    if moments is None:
        return None
    n, mean = moments[0, 0], moments[1] / moments[0]
    scale = np.sqrt(np.maximum(moments[2] / n - mean**2, 1e-12))
    rng = np.random.default_rng(seed)
    waves = rng.standard_normal((len(mean), features)) / width
    model = QualityModel(mean, scale, waves, rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.zeros(1), np.zeros(1))

    def equations(stats: np.ndarray, label: np.ndarray) -> np.ndarray:
        z = model.features(stats)
        return np.hstack([z.T @ z, (z.T @ label)[:, None]])

    sums = partition_sums(used, equations)
    model.weights = np.linalg.solve(sums[:, :-1] + ridge * n * np.eye(features + 1) / features, sums[:, -1])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.round(model.raw(matrix(b.column(0))), 3)), b.column(1)], ["raw", "label"])

    steps = used.mapInArrow(raw, "raw double, label double").groupBy("raw").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight").fit(steps)
    model.raw_levels, model.levels = isotonic.boundaries.toArray(), isotonic.predictions.toArray()
    return model


def score_quality(stats: DataFrame, model: QualityModel | None) -> DataFrame:
    """Replace ``stats`` by ``score``: the probability of label 1, or 0.5 without a model."""
    if model is None:
        return stats.drop("stats").withColumn("score", F.lit(0.5))
    others = [c for c in stats.columns if c not in ("stats", "score")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(matrix(batch.column("stats"))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(score)], [*others, "score"])

    return stats.select(*others, "stats").mapInArrow(rows, stats.select(*others).schema.add("score", "double"))
