"""Quality rules: fixed limits on a document's form, then boosted trees over its statistics.

The trees are grown on binned features with a logistic loss.  Features named in
MONOTONE may only lower (or raise) the verdict as they grow.  A grown ensemble
is a set of numpy arrays, one row of nodes per tree in heap order, so a batch of
documents walks all trees in a few vector steps.

A document is kept when it passes the fixed limits and the trees give it at
least ``threshold``.  Null and empty texts have no words and fail the limits.
Repeated rows get equal verdicts.  Without labels of both classes the trees say
nothing and the fixed limits decide alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.labelled import labelled_counts
from bidlens.llm.text_stats import COUNTS, FEATURES, document_stats, features

BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"
# -1: more of it never makes a document better.
MONOTONE = {"symbols": -1, "repeated_lines": -1, "repeated_words": -1, "upper": -1}
TRAINING_ROWS = 20_000
BINS = 64


@dataclass(frozen=True)
class TreeEnsemble:
    """Row t holds tree t in heap order: node i has children 2i + 1 and 2i + 2; a row goes left if x <= cut."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(self.depth):
            taken = np.take_along_axis(x, self.feature[trees, node], 1)
            node = 2 * node + 1 + (taken > self.cut[trees, node])
        return self.start + self.value[trees, node].sum(1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -500, 500)))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
         least: int = 20, ridge: float = 1.0, monotone: dict[int, int] | None = None) -> TreeEnsemble:
    """Boost ``trees`` trees for the probability of y = 1; ``least`` is the fewest rows of a leaf.

    A split on a constrained feature must order its children's values, and the values below
    each child stay on its side of their midpoint, so the whole tree keeps the direction.
    """
    monotone = monotone or {}
    n, k = x.shape
    inner, nodes = 2**depth - 1, 2 ** (depth + 1) - 1
    feature, cut, value = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, nodes))
    start = float(np.log((y.sum() + 1) / (n - y.sum() + 1)))
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for j in range(k)]
    binned = np.column_stack([np.searchsorted(edges[j], x[:, j]) for j in range(k)])
    margin = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, weight = y - p, p * (1 - p)
        at = np.zeros(n, np.int64)
        bounds = {0: (-np.inf, np.inf)}
        value[t, 0] = slope.sum() / (weight.sum() + ridge)
        for node in range(inner):
            rows = np.flatnonzero(at == node)
            low, high = bounds[node]
            best = (1e-9, None)
            whole = slope[rows].sum() ** 2 / (weight[rows].sum() + ridge)
            for j in range(k) if len(rows) >= 2 * least else ():
                g, h, c = (np.cumsum(np.bincount(binned[rows, j], w, len(edges[j]) + 1))[:-1] for w in (slope[rows], weight[rows], None))
                g2, h2 = slope[rows].sum() - g, weight[rows].sum() - h
                left, right = np.clip(g / (h + ridge), low, high), np.clip(g2 / (h2 + ridge), low, high)
                gain = np.where((c >= least) & (len(rows) - c >= least) & ((right - left) * monotone.get(j, 0) >= 0),
                                g**2 / (h + ridge) + g2**2 / (h2 + ridge) - whole, -np.inf)
                if len(gain) and gain.max() > best[0]:
                    b = int(gain.argmax())
                    best = (gain[b], (j, b, left[b], right[b]))
            kids = 2 * node + 1, 2 * node + 2
            if best[1] is None:  # all rows go left, with the node's own value
                value[t, kids[0]] = value[t, kids[1]] = value[t, node]
                bounds[kids[0]] = bounds[kids[1]] = (value[t, node], value[t, node])
                at[rows] = kids[0]
                continue
            j, b, left, right = best[1]
            feature[t, node], cut[t, node] = j, edges[j][b]
            value[t, kids[0]], value[t, kids[1]] = left, right
            middle, way = (left + right) / 2, monotone.get(j, 0)
            bounds[kids[0]] = (low, middle) if way > 0 else (middle, high) if way < 0 else (low, high)
            bounds[kids[1]] = (middle, high) if way > 0 else (low, middle) if way < 0 else (low, high)
            at[rows] = np.where(binned[rows, j] <= b, *kids)
        value[t] *= rate
        margin += value[t, at]
    return TreeEnsemble(feature, cut, value, depth, start)


def fit(stats: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> TreeEnsemble | None:
    """Trees grown on at most ``rows`` labelled documents, those with the smallest hashes of doc_id."""
    chosen = labelled_counts(stats, labels).orderBy(F.xxhash64("doc_id"), *COUNTS).select(*COUNTS, "quality").limit(rows).toPandas()
    if chosen["quality"].nunique() < 2:
        return None
    x = features(chosen[COUNTS].to_numpy())
    return grow(x, chosen["quality"].to_numpy(np.float64), monotone={FEATURES.index(f): way for f, way in MONOTONE.items()})


def apply_rules(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id, BASE_COLUMNS, base_failed, tree_score (the trees' probability) and kept for every document."""
    stats = document_stats(docs).checkpoint()
    model = fit(stats, labels)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.column_stack([batch.column(i + 1).to_numpy() for i in range(len(COUNTS))])
            good = model.probability(features(counts)) if model else np.ones(len(counts))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(1 + len(BASE_COLUMNS))), pa.array(good)],
                                             names=["doc_id", *BASE_COLUMNS, "tree_score"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in BASE_COLUMNS) + ", tree_score double"
    return (
        stats.select("doc_id", *COUNTS).mapInArrow(run, schema)
        .withColumn("base_failed", F.expr(BASE_FAILED))
        .withColumn("kept", ~F.col("base_failed") & (F.col("tree_score") >= threshold))
    )
