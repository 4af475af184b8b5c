import random

import numpy as np
from pyspark.sql import functions as F

from bidlens.operators.quantiles import grouped_quantiles, metric_quantiles
from bidlens.operators.sequence import with_previous


def r7(values, p):
    return float(np.quantile(np.array(sorted(values), dtype=float), p, method="linear"))


import pytest


@pytest.mark.parametrize("hot", [0, 100, None])
def test_grouped_quantiles_match_brute_force(spark, hot):
    rng = random.Random(7)
    rows = []
    rid = 0
    # one hot group, several small ones, a group of ties and a one-value group
    for g, n in [("hot", 3000), ("a", 5), ("b", 2), ("c", 1), ("ties", 40)]:
        for _ in range(n):
            rid += 1
            v = 7 if g == "ties" else rng.randint(0, 50)
            rows.append((g, v, rid))
    rows.append(("a", None, 0))
    df = spark.createDataFrame(rows, "g string, v long, id long")
    out = grouped_quantiles(df, ["g"], "v", ["id"], [0.25, 0.5, 0.75], partitions=7, hot_threshold=hot).collect()
    got = {(r.g, r.p): r.quantile for r in out}
    for g in ["hot", "a", "b", "c", "ties"]:
        vals = [v for gg, v, _ in rows if gg == g and v is not None]
        for p in [0.25, 0.5, 0.75]:
            assert abs(got[(g, p)] - r7(vals, p)) < 1e-9


@pytest.mark.parametrize("hot", [0, None])
def test_global_and_metric_quantiles(spark, hot):
    df = spark.createDataFrame(
        [("x", float(v), i) for i, v in enumerate([1, 2, 4, 10])] + [("y", float("inf"), 9), ("y", 3.0, 10)],
        "m string, v double, id long",
    )
    cols = {"mx": ("x", 0.5), "my": ("y", 0.5), "qx": ("x", 0.25)}
    wide = metric_quantiles(df, [], "m", "v", ["id"], cols, hot_threshold=hot).collect()[0]
    assert wide.qx == 1.75
    assert wide.mx == 3.0
    assert wide.my == float("inf")


@pytest.mark.parametrize("max_rows", [1, 2, 100])
def test_with_previous_crosses_buckets(spark, max_rows):
    rows = [("k", t, i) for i, t in enumerate([5, 1, 1, 30, 31, 100, 250, 251, 251, 251])] + [("j", 3, 100)]
    df = spark.createDataFrame(rows, "k string, time long, id long")
    out = with_previous(df, ["k"], ["time", "id"], [], max_rows).collect()
    prev = {r.id: (r.prev_time, r.prev_id) for r in out}
    ordered = sorted([(t, i) for k, t, i in rows if k == "k"])
    for (pt, pi), (t, i) in zip(ordered, ordered[1:]):
        assert prev[i] == (pt, pi)
    assert prev[ordered[0][1]] == (None, None)
    assert prev[100] == (None, None)


@pytest.mark.parametrize("max_rows", [2, 5])
def test_with_previous_splits_a_burst(spark, max_rows):
    # one busy key: most rows packed into a short burst, a few spread far apart, ties inside the burst
    times = [1000 + (i // 3) for i in range(60)] + [0, 10 ** 9, 2 * 10 ** 9, 3 * 10 ** 9]
    rows = [("k", t, i) for i, t in enumerate(times)] + [("j", 7, 500), ("j", 7, 501)]
    df = spark.createDataFrame(rows, "k string, time long, id long").repartition(3)
    out = with_previous(df, ["k"], ["time", "id"], [], max_rows).collect()
    prev = {r.id: (r.prev_time, r.prev_id) for r in out}
    assert len(prev) == len(rows)
    for key in ("k", "j"):
        ordered = sorted([(t, i) for k, t, i in rows if k == key])
        assert prev[ordered[0][1]] == (None, None)
        for (pt, pi), (t, i) in zip(ordered, ordered[1:]):
            assert prev[i] == (pt, pi)


def test_burst_pieces_stay_near_the_row_bound(spark):
    from pyspark.sql import functions as F

    from bidlens.operators import sequence as S

    # a made-up busy key: a dense burst of distinct times plus a few far-away rows
    times = [5000 + i for i in range(200)] + [0, 10 ** 9, 2 * 10 ** 9]
    df = spark.createDataFrame([("k", t, i) for i, t in enumerate(times)], "k string, time long, id long")
    max_rows = 10
    hot = S.hot_key_spans(df, ["k"], "time", max_rows).withColumn("_seq_hot", F.lit(True))
    rows = df.join(hot, ["k"], "left").withColumn(S._BUCKET, F.expr("(time - _t0) div _w"))
    sizes = [r["count"] for r in S._split_overfull(rows, ["k"], "time", max_rows)
             .groupBy(S._BUCKET, S._SUB).count().collect()]
    assert sum(sizes) == len(times)
    assert max(sizes) <= 2 * max_rows
