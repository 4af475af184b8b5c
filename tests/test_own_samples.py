"""Forests with known samples, what they say about features and bidders, and drift (all rows made up for the test)."""

import random

import numpy as np
import pyarrow as pa
import pytest

from bidlens.config import ForestConfig
from bidlens.model.drift import feature_drift
from bidlens.plans.features import FEATURE_COLUMNS

SMALL = ForestConfig(num_trees=60, mtry=6)
DDL = "bidder_id string, outcome int, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)


@pytest.fixture(scope="module")
def training(spark):
    """Bots have large ip_count, but for a few; tottime is the same for all; all other features are noise."""
    rng = random.Random(4)
    rows = []
    for i in range(150):
        bot = int(i % 5 == 0)
        own = {c: float(rng.randrange(6)) for c in FEATURE_COLUMNS} | {"tottime": 1.0, "ip_count": 10.0 * (bot ^ (i % 25 == 0)) + rng.randrange(6)}
        rows.append((f"b{i:03d}", bot, *own.values()))
    return spark.createDataFrame(rows, DDL)


def _walk(tree, x):
    node, path = 0, [0]
    while tree.feature[node] >= 0:
        node = tree.left[node] if x[tree.feature[node]] <= tree.threshold[node] else tree.right[node]
        path.append(node)
    return path


def test_drift_matches_brute_force(training):
    train, test = training.where("outcome = 0"), training.where("outcome = 1").drop("outcome")
    found = {r.feature: r for r in feature_drift(train, test).collect()}
    for c in FEATURE_COLUMNS:
        a, b = (np.array([r[0] for r in side.select(c).collect()]) for side in (train, test))
        want = max(abs((a <= v).mean() - (b <= v).mean()) for v in np.append(a, b))
        assert found[c][1:] == (pytest.approx(want), np.median(a), np.median(b))
    empty = feature_drift(train, test.limit(0)).collect()
    assert len(empty) == 37 and all(r.distance is None and r.test_median is None and r.train_median is not None for r in empty)
