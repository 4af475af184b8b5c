"""Streams stopped and restarted end where the batch jobs end (bid rows made up for the test)."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from bidlens.sources.tables import BID_SCHEMA

ARROW_BIDS = pa.schema([("bid_id", pa.int64()), ("bidder_id", pa.string()), ("auction", pa.string()),
                        ("merchandise", pa.string()), ("device", pa.string()), ("time", pa.int64()),
                        ("country", pa.string()), ("ip", pa.string()), ("url", pa.string())])


def _rows(n=400, seed=5):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        # late rows: larger ids, earlier times
        t = 9_630_000_000_000_000 + rng.randint(0, 140_000_000_000_000)
        out.append((i + 1, rng.choice(["b1", "b2", "b3", "hot", "hot", "hot"]), rng.choice(["a1", "a2", "a3", "a4"]),
                    None, rng.choice(["d1", "d2", None]), t, rng.choice(["in", "ng", "", None]),
                    rng.choice(["i1", "i2", "i3"]), "u"))
    out.append((n + 1, "b1", "a1", None, "d1", 9_680_000_000_000_000, "in", "i1", "u"))
    return out


def _land(folder, rows, parts, start):
    os.makedirs(folder, exist_ok=True)
    size = (len(rows) + parts - 1) // parts
    for k in range(parts):
        chunk = rows[k * size:(k + 1) * size]
        cols = list(zip(*chunk)) if chunk else [[] for _ in ARROW_BIDS]
        table = pa.table({f.name: pa.array(c, f.type) for f, c in zip(ARROW_BIDS, cols)})
        pq.write_table(table, os.path.join(folder, f"part-{start + k:03d}.parquet"))


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def _wide_rows(n=700, seed=17):
    """Made-up bids over many bidders and auctions, so a batch leaves most rows untouched."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        t = 9_630_000_000_000_000 + rng.choice([0, 1, 10 ** 9, 10 ** 12, 10 ** 13]) * rng.randint(0, 9000)
        out.append((i + 1, rng.choice(["hot"] * 5 + [f"b{k}" for k in range(30)]), f"a{rng.randint(1, 12)}",
                    rng.choice(["m1", None]), rng.choice(["d1", "d2", None]), t, rng.choice(["in", "ng", "", None]),
                    rng.choice(["i1", "i2", "i3"]), "u"))
    return out


def _close(a, b):
    x, y = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    if len(x) != len(y):
        return False
    for r, s in zip(x, y):
        for u, v in zip(r, s):
            if isinstance(u, float):
                if abs(u - v) > 1e-9 * max(1.0, abs(u)):
                    return False
            elif u != v:
                return False
    return True


def _land_by_auction(folder, rows):
    """Later files touch only a few auctions; the last one holds late rows of every auction."""
    early = [r for r in rows if r[0] % 5]
    late = [r for r in rows if not r[0] % 5]
    groups = [[r for r in early if int(r[2][1:]) <= 6], [r for r in early if int(r[2][1:]) in (7, 8)],
              [r for r in early if int(r[2][1:]) > 8]]
    for k, chunk in enumerate(groups):
        _land(folder, chunk, 1, k)
    return late


def test_affected_bidders_follow_shared_auctions(spark):
    from bidlens.config import BidConfig
    from bidlens.plans.features import affected_bidders, bidder_features, refreshed_raw

    T = 9_640_000_000_000_000
    old = [(1, "x", "a1", None, "d", T, "in", "i", "u"), (2, "y", "a1", None, "d", T + 5, "in", "i", "u"),
           (3, "z", "a2", None, "d", T + 7, "in", "i", "u"), (4, "w", "a3", None, "d", T + 9, "in", "i", "u"),
           (5, "y", "a3", None, "d", T + 11, "in", "i", "u")]
    # a late bid into a1: x and y share that auction, z and w do not
    new = [(6, "x", "a1", None, "d", T + 2, "ng", "j", "u")]
    every = spark.createDataFrame(old + new, BID_SCHEMA)
    fresh = spark.createDataFrame(new, BID_SCHEMA)
    assert {r.bidder_id for r in affected_bidders(every, fresh).collect()} == {"x", "y"}
    cfg = BidConfig()
    before, _ = refreshed_raw(None, spark.createDataFrame(old, BID_SCHEMA), None, cfg)
    after, _ = refreshed_raw(before, every, fresh, cfg)
    full, _ = refreshed_raw(None, every, None, cfg)
    assert _same(after.select(*sorted(full.columns)), full.select(*sorted(full.columns)))
    assert {r.bidder_id for r in bidder_features(every, cfg).collect()} == {"x", "y", "z", "w"}
