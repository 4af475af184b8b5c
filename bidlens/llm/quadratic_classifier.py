"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed counts of a document's form.  Means
and covariances come from sums that Spark adds up over all labelled rows, so
any number of rows trains the model; only those sums reach the driver.  A
class's covariance is shrunk towards the covariance that both classes share and
towards its diagonal, and its Cholesky factor is computed once.  A score is the
logistic function of the difference of the two log densities plus log priors.

Null and empty texts are scored like any text without words.  Without labels of
both classes every score is the share of label 1 (one half without any label).
Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.labelled import labelled_counts
from bidlens.llm.text_stats import COUNTS, FEATURES, chunk_counts, document_stats, features
from bidlens.llm.words import text_chunks

THRESHOLD = 0.3
SIZE = len(FEATURES)


@dataclass(frozen=True)
class QuadraticModel:
    """Per class: mean, inverse Cholesky factor of the covariance, and log prior less half the log determinant."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray
    prior: float

    def score(self, counts: np.ndarray) -> np.ndarray:
        if not len(self.means):
            return np.full(len(counts), self.prior)
        x = features(counts)
        density = [c - 0.5 * (((x - m) @ w.T) ** 2).sum(1) for m, w, c in zip(self.means, self.whiten, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def _class_sums(rows: DataFrame) -> dict[int, np.ndarray]:
    """Per label, the sums of outer products of (1, features) over all rows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, SIZE + 1, SIZE + 1))
        for batch in batches:
            counts = np.column_stack([batch.column(i).to_numpy() for i in range(len(COUNTS))])
            label = batch.column(len(COUNTS)).to_numpy()
            x = np.column_stack([np.ones(len(counts)), features(counts)])
            for k in (0, 1):
                sums[k] += x[label == k].T @ x[label == k]
        label, cell = np.divmod(np.arange(sums.size, dtype=np.int32), np.int32((SIZE + 1) ** 2))
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(cell), pa.array(sums.ravel())], names=["label", "cell", "value"])

    cells = rows.select(*COUNTS, "quality").mapInArrow(run, "label int, cell int, value double")
    out = {k: np.zeros((SIZE + 1) ** 2) for k in (0, 1)}
    for r in cells.groupBy("label", "cell").agg(F.sum("value").alias("value")).collect():
        out[r["label"]][r["cell"]] = r["value"]
    return {k: v.reshape(SIZE + 1, SIZE + 1) for k, v in out.items()}


def fit(stats: DataFrame, labels: DataFrame, shrink: float = 0.1, ridge: float = 1e-3) -> QuadraticModel:
    """Learn from the rows of ``stats`` that ``labels`` (doc_id, quality) marks.

    ``shrink`` is the weight of the shared covariance in each class's own, and again of the
    diagonal; ``ridge`` is added to every variance, so a constant feature does no harm.
    """
    sums = _class_sums(labelled_counts(stats, labels))
    n = np.array([sums[k][0, 0] for k in (0, 1)])
    if n.min() < 1:
        return QuadraticModel(np.zeros((0, SIZE)), np.zeros((0, SIZE, SIZE)), np.zeros(0), n[1] / n.sum() if n.sum() else 0.5)
    means = np.array([sums[k][0, 1:] / n[k] for k in (0, 1)])
    own = [sums[k][1:, 1:] / n[k] - np.outer(means[k], means[k]) for k in (0, 1)]
    shared = (own[0] * n[0] + own[1] * n[1]) / n.sum()
    whiten, offsets = [], []
    for k in (0, 1):
        cov = (1 - shrink) * own[k] + shrink * shared
        cov = (1 - shrink) * cov + shrink * np.diag(np.diag(cov)) + ridge * np.eye(SIZE)
        factor = np.linalg.cholesky(cov)
        whiten.append(np.linalg.inv(factor))
        offsets.append(np.log(n[k] / n.sum()) - np.log(np.diag(factor)).sum())
    return QuadraticModel(means, np.array(whiten), np.array(offsets), n[1] / n.sum())


def score_stats(stats: DataFrame, model: QuadraticModel, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, score, predicted) for each row of counts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(np.column_stack([batch.column(i + 1).to_numpy() for i in range(len(COUNTS))]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    return stats.select("doc_id", *COUNTS).mapInArrow(run, "doc_id long, score double, predicted int")


def keep_good(docs: DataFrame, model: QuadraticModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``threshold``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            yield part.filter(pa.array(model.score(chunk_counts(texts)) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def classify(docs: DataFrame, labels: DataFrame, held_out: str = "false", threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    ``held_out`` is a SQL condition on doc_id; documents that meet it teach the model nothing.
    """
    stats = document_stats(docs).checkpoint()
    model = fit(stats.where(f"not coalesce({held_out}, true)"), labels)
    return score_stats(stats, model, threshold).selectExpr("doc_id", f"coalesce({held_out}, true) held_out", "score", "predicted")
