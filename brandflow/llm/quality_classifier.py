"""A quality score for documents from their text statistics.

Random Fourier features approximate a Gaussian kernel over standardised
statistics, so a ridge regression on them is a kernel classifier whose normal
equations are sums over rows: every task adds up its own, and only matrices of
fixed size reach the driver.  Isotonic calibration then turns the regression's
output into the share of good documents at that level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandflow.llm.text_statistics import RATIOS, ratio, text_statistics
from brandflow.llm.stored import stored

FEATURES = ["log_words", *RATIOS]
N_WAVES = 256
LEVELS = 200


@dataclass
class QualityModel:
    """Everything a task needs to score rows of statistics."""

    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    shares: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        standard = np.clip((rows - self.centre) / self.scale, -6, 6)
        return np.column_stack([np.cos(standard @ self.waves + self.phases), np.ones(len(rows))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.levels, self.shares)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(name).to_numpy(zero_copy_only=False) for name in FEATURES])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += n
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def quality_features(docs: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The classifier's inputs for every row, with the columns in ``carry``."""
    return text_statistics(docs, text, carry).select(
        *carry, F.log1p("n_words").alias("log_words"), *[ratio(name).alias(name) for name in RATIOS]
    )


def fit_quality(labelled: DataFrame, label: str = "quality", ridge: float = 1e-3, width: float = 3.0) -> QualityModel:
    """Fit on rows of ``quality_features`` with a 0/1 ``label``; null labels are left out.

    ``width`` is the kernel's, in standard deviations.  Without any labelled
    row every score is 0.5.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(*FEATURES, F.col(label).cast("double").alias("label"))
    summary = rows.agg(
        *[F.avg(name).alias(f"avg_{name}") for name in FEATURES], *[F.stddev_pop(name).alias(f"std_{name}") for name in FEATURES]
    ).first()
    random = np.random.default_rng(11)
    model = QualityModel(
        np.array([summary[f"avg_{name}"] or 0.0 for name in FEATURES]),
        np.array([summary[f"std_{name}"] or 1.0 for name in FEATURES]),
        random.normal(size=(len(FEATURES), N_WAVES)) / width,
        random.uniform(0, 2 * np.pi, N_WAVES),
        np.zeros(N_WAVES + 1),
        np.array([0.0]),
        np.array([0.5]),
    )
    if summary[0] is None:
        return model
    size = N_WAVES + 1

    def normal_equations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 2))
        for batch in batches:
            x, y = model.features(_matrix(batch)), batch.column("label").to_numpy(zero_copy_only=False)
            total += np.column_stack([x.T @ x, x.T @ y, x.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = rows.mapInArrow(normal_equations, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    cells = cells.toPandas().sort_values("cell")["value"].to_numpy().reshape(size, size + 2)
    gram, target, n = cells[:, :size], cells[:, size], cells[-1, -1]
    model.weights = np.linalg.solve(gram + ridge * n * np.eye(size), target)

    def outputs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            level = np.round(np.clip(model.raw(_matrix(batch)), -0.5, 1.5) * LEVELS) / LEVELS
            yield pa.RecordBatch.from_arrays([pa.array(level), batch.column("label")], ["level", "label"])

    levels = rows.mapInArrow(outputs, "level double, label double").groupBy("level")
    levels = levels.agg(F.avg("label").alias("share"), F.count("*").alias("n")).toPandas().sort_values("level")
    model.levels = levels["level"].to_numpy()
    model.shares = np.clip(isotonic(levels["share"].to_numpy(), levels["n"].to_numpy()), 0, 1)
    return model


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """``features`` with a ``score`` from 0 to 1 in place of the statistics."""
    shared = features.sparkSession.sparkContext.broadcast(model)

    # Only the statistics go to Python; texts that come along stay where they are.
    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(np.column_stack([x.to_numpy(zero_copy_only=False) for x in columns])))

    return features.withColumn("score", score(*FEATURES)).drop(*FEATURES)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the ids that is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, carry: tuple[str, ...] = ()) -> DataFrame:
    """Score every document (``doc_id``, ``text``) after learning from ``labels`` (``doc_id``, ``quality``).

    Returns ``doc_id``, ``held_out``, ``score`` (higher: better), ``predicted``
    (1 from ``threshold`` on) and the columns in ``carry``, for every row.
    Held-out ids are never learnt from.  A null text counts as empty; it and an
    empty one get a score like any other.  Rows without an id are scored, not
    learnt from.  Repeated labels count as often as they occur.
    """
    features = stored(quality_features(docs))
    known = labels.select(F.col("doc_id"), F.col("quality").cast("int").alias("quality"))
    model = fit_quality(features.join(known.where(~held_out()), "doc_id"))
    if carry:
        features = quality_features(docs, carry=("doc_id", *carry))
    scored = score_quality(features, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), *carry
    )
