"""Text quality scores from document statistics: a kernel classifier that needs one pass to fit.

Random Fourier features turn a Gaussian kernel over a dozen statistics of a text into a linear
model. Each partition sums its part of the normal equations, one small solve fits ridge weights,
and isotonic regression on other labelled rows turns raw scores into probabilities.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import frees_memory

STATISTICS = (
    "log_bytes", "upper", "lower", "digit", "space", "line_end", "stop", "symbol", "beyond_ascii", "log_word_bytes", "distinct_words", "word_repeats", "line_repeats",
)
#: Kinds of bytes, in the order of the statistics from ``upper`` on; all others are symbols.
BYTE_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\r\n", b".,;:?!'\"()-")
MOST_LABELS = 200_000
FITTING_TASKS = 16


def byte_kind_table() -> np.ndarray:
    kinds = np.full(256, len(BYTE_KINDS), dtype=np.uint8)
    kinds[128:] = len(BYTE_KINDS) + 1
    for kind, members in enumerate(BYTE_KINDS):
        kinds[list(members)] = kind
    return kinds


def text_statistics(text: str | None, kinds: np.ndarray) -> list[float]:
    """The ``STATISTICS`` of one whole text; all 0 for a null or empty one."""
    body = (text or "").encode()
    if not body:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(kinds[np.frombuffer(body, dtype=np.uint8)], minlength=len(BYTE_KINDS) + 2)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    repeats = sum(map(operator.eq, words, words[1:]))
    return [np.log1p(len(body)), *(counts / len(body)), np.log1p(len(body) / n), len(set(words)) / n, repeats / n, 1 - len(set(lines)) / len(lines)]


def document_statistics(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, stats) with the statistics of each whole text."""

    @frees_memory
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = byte_kind_table()
        for batch in batches:
            stats = [text_statistics(body.as_py(), kinds) for body in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(stats, pa.list_(pa.float64()))], names=["key", "stats"])

    return documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(measure, "key long, stats array<double>")


class QualityModel(NamedTuple):
    """Scaling, random features, ridge weights and the calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    share: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.spread, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.directions + self.phases)
        return np.hstack([waves, scaled, np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated scores; a thousandth of the raw score keeps those of one calibration step in order."""
        raw = self.features(stats) @ self.weights
        return 0.999 * np.interp(raw, self.raw, self.share) + 0.001 * np.clip(raw, 0, 1)


def stacked(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), len(STATISTICS))


def fit_quality(labelled: DataFrame, features: int = 256, width: float = 4.0, ridge: float = 1e-3, most_labels: int = MOST_LABELS, seed: int = 5) -> QualityModel:
    """Fit on rows (key, stats, label), with labels 0 and 1.

    At most about ``most_labels`` rows are used, chosen by the hash of their key. A quarter of them
    calibrates the scores. Null labels are ignored. Without labels every score is about a half, and
    with labels of one kind it is about that label.
    """
    labelled = labelled.where(F.col("label").isNotNull() & F.col("key").isNotNull()).select("key", "stats", F.col("label").cast("double").alias("label"))
    every = labelled.count() // most_labels + 1
    part = F.pmod(F.xxhash64("key"), F.lit(4 * every))
    rows = labelled.where(part < 4).withColumn("calibrates", part == 0).coalesce(FITTING_TASKS).persist()
    each = [F.col("stats")[i] for i in range(len(STATISTICS))]
    scale = np.array(rows.agg(*map(F.avg, each), *map(F.stddev_pop, each)).first(), dtype=float).reshape(2, -1)
    mean, spread = np.nan_to_num(scale[0]), np.where(np.nan_to_num(scale[1]) > 1e-9, scale[1], 1.0)
    random = np.random.default_rng(seed)
    directions, phases = random.standard_normal((len(STATISTICS), features)) / width, random.uniform(0, 2 * np.pi, features)
    model = QualityModel(mean, spread, directions, phases, np.zeros(0), np.array([0.0]), np.array([0.5]))
    size = features + len(STATISTICS) + 1

    @frees_memory
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = model.features(stacked(batch.column("stats")))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    parts = rows.where("not calibrates").select("stats", "label").mapInArrow(sums, "sums binary").collect()
    total = sum((np.frombuffer(p.sums).reshape(size, size + 1) for p in parts), np.zeros((size, size + 1)))
    weights = np.linalg.solve(total[:, :-1] + ridge * max(1.0, total[-1, -2]) * np.eye(size) / size, total[:, -1])
    model = model._replace(weights=weights)

    @F.pandas_udf("double")
    def raw_score(stats):
        import pandas as pd

        return pd.Series(model.features(np.stack(stats.to_numpy())) @ weights)

    calibration = rows.where("calibrates").select(raw_score("stats").alias("raw"), "label")
    if not calibration.isEmpty():
        curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(calibration)
        model = model._replace(raw=curve.boundaries.toArray(), share=curve.predictions.toArray())
    rows.unpersist()
    return model


def quality_of(text: Column, model: QualityModel) -> Column:
    """Score of a text column, to filter or sort documents by where they are."""

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        kinds = byte_kind_table()
        return pd.Series(model.score(np.array([text_statistics(t, kinds) for t in texts]).reshape(-1, len(STATISTICS))))

    return score(text)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Rows (key, score) with scores from 0 to 1, higher for better texts."""

    @frees_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(model.score(stacked(batch.column("stats"))))], names=["key", "score"])

    return statistics.select("key", "stats").mapInArrow(score, "key long, score double")
