"""Network, merchandise and auction-velocity queries against brute force on made-up bids."""

import random

from bidlens.config import BidConfig
from bidlens.operators import auctions as A
from bidlens.operators import bidders as B
from bidlens.sources.tables import BID_SCHEMA

HOUR = BidConfig().hour_ticks


def _rows(n=500, seed=3):
    rng = random.Random(seed)
    ips = ["10.1.2.3", "10.1.2.4", "10.1.9.9", "10.7.0.1", "11.1.2.3", "1.2", "", None]
    merch = ["toys", "books", "jewelry", "", None]
    out = []
    for i in range(n):
        t = 9_640_000_000_000_000 + rng.choice([0, 1, HOUR // 3, HOUR, 5 * HOUR]) * rng.randint(0, 6)
        out.append((i + 1, rng.choice(["hot"] * 4 + ["b1", "b2", "b3"]), rng.choice(["a1", "a2", "a3", "a4"]),
                    rng.choice(merch), "d", t, "in", rng.choice(ips), "u"))
    # odd rows: a bidder with no known IP or category, an auction with one time, a tie in categories
    out += [(n + 1, "quiet", "solo", None, "d", 9_650_000_000_000_000, "in", None, "u"),
            (n + 2, "quiet", "solo", None, "d", 9_650_000_000_000_000, "in", None, "u"),
            (n + 3, "tie", "a1", "zeta", "d", 9_650_000_000_000_000, "in", "9.9.9.9", "u"),
            (n + 4, "tie", "a1", "alpha", "d", 9_650_000_000_000_001, "in", "9.9.9.8", "u")]
    return out


def _prefix(ip, k):
    return ".".join(ip.split(".")[:k])


def test_ip_prefix_counts_brute_force(spark):
    rows = _rows()
    got = {r.bidder_id: (r.ips, r.networks_24, r.networks_16)
           for r in B.ip_prefix_counts(spark.createDataFrame(rows, BID_SCHEMA)).collect()}
    want = {}
    for b in {r[1] for r in rows}:
        ips = {r[7] for r in rows if r[1] == b and r[7] is not None}
        want[b] = (len(ips), len({_prefix(i, 3) for i in ips}), len({_prefix(i, 2) for i in ips}))
    assert got == want
    assert got["quiet"] == (0, 0, 0)


def test_merchandise_mix_brute_force(spark):
    rows = _rows()
    got = {r.bidder_id: tuple(r)[1:] for r in B.merchandise_mix(spark.createDataFrame(rows, BID_SCHEMA)).collect()}
    want = {}
    for b in {r[1] for r in rows}:
        mine = [r[3] for r in rows if r[1] == b]
        counts = {}
        for m in mine:
            if m is not None:
                counts[m] = counts.get(m, 0) + 1
        main = min(counts, key=lambda m: (-counts[m], m)) if counts else None
        want[b] = (len(mine), len(counts), main, counts[main] / len(mine) if main is not None else None)
    assert got == want
    assert got["tie"][2] == "alpha" and got["quiet"][1:] == (0, None, None)


def test_auction_bid_velocity_brute_force(spark):
    rows = _rows()
    got = {r.auction: tuple(r)[1:] for r in A.auction_bid_velocity(spark.createDataFrame(rows, BID_SCHEMA)).collect()}
    assert set(got) == {r[2] for r in rows}
    for a, (bids, first, last, hours, rate, share) in got.items():
        times = [r[5] for r in rows if r[2] == a]
        assert (bids, first, last) == (len(times), min(times), max(times))
        assert abs(hours - (last - first) / HOUR) <= 1e-12 * max(1.0, hours)
        if last == first:
            assert rate is None
        else:
            assert abs(rate - bids / hours) <= 1e-9 * rate
        assert share == sum(1 for t in times if t > last - HOUR) / bids
    assert got["solo"][3:] == (0.0, None, 1.0)


def test_auction_concurrency_brute_force(spark):
    rows = _rows()
    got = {r.bidder_id: tuple(r)[1:] for r in B.auction_concurrency(spark.createDataFrame(rows, BID_SCHEMA)).collect()}
    want = {}
    for b in {r[1] for r in rows}:
        hours = {}
        for r in rows:
            if r[1] == b:
                hours.setdefault(r[5] // HOUR, set()).add(r[2])
        best = min(hours, key=lambda h: (-len(hours[h]), h))
        want[b] = (len(hours[best]), best, len(hours))
    assert got == want


def test_url_concentration_brute_force(spark):
    rows = _rows()
    # made-up referrers: a missing url ties with a named one, which must win the tie
    rows += [(900 + k, "urls", "a1", None, "d", 9_650_000_000_000_000, "in", "1.1.1.1", u)
             for k, u in enumerate([None, None, "zz", "zz", "ab"])]
    got = {r.bidder_id: tuple(r)[1:] for r in B.url_concentration(spark.createDataFrame(rows, BID_SCHEMA)).collect()}
    want = {}
    for b in {r[1] for r in rows}:
        counts = {}
        for r in rows:
            if r[1] == b:
                counts[r[8]] = counts.get(r[8], 0) + 1
        top = min(counts, key=lambda u: (-counts[u], u is None, u or ""))
        n = sum(counts.values())
        want[b] = (n, len(counts), top, counts[top] / n)
    assert got == want
    assert got["urls"] == (5, 3, "zz", 0.4)
