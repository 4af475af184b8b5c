"""Boundary rules of the feature families, on small bid logs made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from bidlens.config import BidConfig
from bidlens.operators import auctions as A
from bidlens.operators import bidders as B
from bidlens.operators import diagnostics as D
from bidlens.operators.ranks import in_order
from bidlens.plans.features import bidder_features
from tests.fixtures import BID_DDL

CUT1, CUT2 = 9_680_000_000_000_000, 9_740_000_000_000_000
G = 53_031_366


def bids(spark, rows):
    full = [(i + 1, b, a, None, d, t, c, ip, "u") for i, (b, a, d, t, c, ip) in enumerate(rows)]
    return spark.createDataFrame(full, BID_DDL)


def test_cut_bids_count_but_have_no_period(spark):
    df = bids(spark, [("X", "a", "d", CUT1, "in", "i"), ("X", "a", "d", CUT1 + 1, "in", "i"),
                      ("X", "a", "d", CUT1 + 11, "in", "i"), ("Y", "a", "d", CUT2, "in", "i")])
    periods = {r.bid_id: r.period for r in B.assign_periods(df).collect()}
    assert periods == {1: None, 2: 2, 3: 2, 4: None}
    tot = {r.bidder_id: r.tottime for r in B.active_time(df).collect()}
    assert tot == {"X": 10, "Y": 0}
    dens = {r.bidder_id: r.bid_density for r in B.bid_density(df).collect()}
    assert dens["Y"] == 0.0 and abs(dens["X"] - 3 / 10) < 1e-12


def test_fast_bands_at_exact_edges(spark):
    t0 = 9_640_000_000_000_000
    df = bids(spark, [("X", "a", "d", t0, "in", "i"), ("X", "a", "d", t0 + 4 * G, "in", "i"),
                      ("X", "a", "d", t0 + 12 * G, "in", "i"), ("X", "a", "d", t0 + 12 * G, "in", "i")])
    r = B.fast_bid_counts(df).first()
    assert (r.n_zero_bid, r.n_four_bid, r.n_eight_bid) == (1, 0, 1)


def test_switch_gap_limit_and_null_pairs(spark):
    t0 = 9_640_000_000_000_000
    lim = 50_000_000_000_000
    df = bids(spark, [("X", "a1", "d", t0, "in", "i"), ("X", "a2", "d", t0 + lim, "in", "i"),
                      ("X", "a3", "d", t0 + lim + 5, None, "i"), ("X", "a3", "d", t0 + lim + 9, "us", "i")])
    r = B.switch_rates(df).first()
    # pairs: (2->3) gap 5 and (3->4) gap 4; the first pair is exactly at the limit and is dropped
    assert r.sw_auc == 0.5 and r.sw_dev == 0.0
    assert r.sw_country == 0.0  # a pair with a null country makes the rate 0
    g = {x.bid_id: x.gap for x in B.bidder_gaps(df).collect()}
    assert g[2] == lim  # kept for the gap statistics
    lat = B.switch_latency(df).first()
    # null-sided pairs are skipped, so country takes the fill: the median of med_time_diff (gaps lim, 5, 4)
    assert lat.med_sw_auc == 5.0 and lat.med_sw_country == 5.0


def test_closed_auction_needs_more_than_min_bids(spark):
    cfg = BidConfig(min_auction_bids=3)
    t0 = 9_600_000_000_000_000
    rows = [("X", "big", "d", t0 + k, "in", "i") for k in range(4)] + \
           [("Y", "exact", "d", t0 + k, "in", "i") for k in range(3)]
    closed = {r.auction for r in A.closed_auctions(bids(spark, rows), cfg).collect()}
    assert closed == {"big"}
    wins = {r.bidder_id: r.win_count for r in A.auction_wins(bids(spark, rows), cfg).collect()}
    assert wins == {"X": 1, "Y": 0}


def test_null_and_empty_country_are_distinct_values(spark):
    df = bids(spark, [("X", "a", "d", 1, None, "i"), ("X", "a", "d", 2, "", "i"), ("X", "a", "d", 3, "in", "i")])
    r = B.entity_cardinality(df).first()
    assert r.cou_count == 3
    cc = B.country_counts(df).first()
    assert cc.n_in == 1 and cc.n_other == 2


def test_no_bidder_with_two_gaps_fills_zero(spark):
    df = bids(spark, [("X", "a", "d", 1, "in", "i"), ("X", "a", "d", 2, "in", "i"), ("Y", "b", "d", 3, "in", "i")])
    rows = {r.bidder_id: r for r in B.gap_stats(df).collect()}
    assert rows["X"].sd_time_diff == 0.0 and rows["Y"].sd_time_diff == 0.0
    assert rows["Y"].med_time_diff == 1.0


def test_density_median_falls_back_to_finite_values(spark):
    t0 = 9_640_000_000_000_000
    rows = [(f"S{k}", "a", "d", t0 + k, "in", "i") for k in range(3)]
    rows += [("M", "a", "d", t0, "in", "i"), ("M", "a", "d", t0 + 4, "in", "i")]
    dens = {r.bidder_id: r.bid_density for r in B.bid_density(bids(spark, rows)).collect()}
    assert dens["M"] == 0.5 and all(dens[f"S{k}"] == 0.5 for k in range(3))


def _random_log(spark, n=600, seed=11):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        b = rng.choice(["hot"] * 6 + ["b1", "b2", "b3", "b4"])
        t = 9_640_000_000_000_000 + rng.choice([0, 1, 5, 10, 10, 10 ** 9, 10 ** 12]) * rng.randint(0, 300)
        rows.append((b, rng.choice(["a1", "a2", "a3"]), rng.choice(["d1", "d2", None]), t,
                     rng.choice(["in", "ng", "", None]), rng.choice(["i1", "i2"])))
    return bids(spark, rows)


@pytest.mark.parametrize("spread", [1, 10**9])
def test_late_arrivals_brute_force(spark, spread):
    """In several blocks, of equal row counts however sparse the bid ids are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = _random_log(spark).withColumn("bid_id", F.col("bid_id") * spread)
    blocks = in_order(df.select("bid_id"), [F.col("bid_id")]).groupBy("block").count()
    assert 2 < blocks.count() <= 8
    rows = sorted(df.select("bid_id", "time").collect())
    want, best = {}, None
    for bid_id, t in rows:
        if best is not None and best > t:
            want[bid_id] = best - t
        best = t if best is None else max(best, t)
    got = {r.bid_id: r.lateness for r in D.late_arrivals(df).collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == want


def test_features_do_not_depend_on_partitioning_or_buckets(spark):
    df = _random_log(spark)
    base = sorted(map(tuple, bidder_features(df, BidConfig()).collect()))
    other = BidConfig(sequence_partition_rows=7, quantile_partitions=3, quantile_hot_group=20)
    shuffled = df.repartition(5, F.rand(1))
    alt = sorted(map(tuple, bidder_features(shuffled, other).collect()))
    assert len(base) == len(alt)
    for x, y in zip(base, alt):
        assert x[0] == y[0]
        for u, v in zip(x[1:], y[1:]):
            assert abs(u - v) <= 1e-9 * max(1.0, abs(u)), (x[0], u, v)


def test_feature_properties(spark):
    rows = bidder_features(_random_log(spark), BidConfig(min_auction_bids=10)).collect()
    for r in rows:
        for c in ["sw_auc", "sw_dev", "sw_country", "sw_ip"]:
            assert 0.0 <= getattr(r, c) <= 1.0
        assert r.cfrac1 + r.cfrac2 + r.cfrac3 + r.cfrac4 + r.cfrac5 <= 1.0 + 1e-12
        assert r.n_four_bid_auc <= r.n_eight_bid_auc
    closed = A.closed_auctions(_random_log(spark), BidConfig(min_auction_bids=10)).count()
    assert sum(r.win_count for r in rows) == closed
