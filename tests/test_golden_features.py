import math

import pytest

from bidlens.config import BidConfig
from bidlens.operators import auctions as A
from bidlens.operators import bidders as B
from bidlens.plans.features import FEATURE_COLUMNS, bidder_features, fill_values
from tests.fixtures import EXPECTED, golden_bids, scale

CFG = BidConfig(min_auction_bids=2)
BIDDERS = ["A", "B", "C", "D"]


def close(got, want, rel=1e-6):
    return math.isclose(got, want, rel_tol=rel, abs_tol=1e-6 * max(1.0, abs(want)) if want == 0 else 0)


@pytest.fixture(scope="module")
def unmasked(spark):
    cfg = CFG.with_(masked_columns=())
    rows = bidder_features(golden_bids(spark), cfg).collect()
    return {r.bidder_id: r for r in rows}


def test_columns_in_order(spark):
    df = bidder_features(golden_bids(spark), CFG)
    assert df.columns == ["bidder_id"] + FEATURE_COLUMNS


@pytest.mark.parametrize("feature", list(EXPECTED))
def test_golden_feature(unmasked, feature):
    unit, values = EXPECTED[feature]
    for bidder, want in zip(BIDDERS, values):
        got = getattr(unmasked[bidder], feature)
        want = want * scale(unit)
        assert math.isclose(got, want, rel_tol=2e-6, abs_tol=1e-9), (feature, bidder, got, want)


def test_default_mask_zeroes_gap_deviation_and_fast_counts(spark, unmasked):
    rows = {r.bidder_id: r for r in bidder_features(golden_bids(spark), CFG).collect()}
    for b in ["B", "C", "D"]:
        for c in ["sd_time_diff", "n_zero_bid", "n_four_bid", "n_eight_bid"]:
            assert getattr(rows[b], c) == 0
        assert rows[b].sw_auc == unmasked[b].sw_auc
    assert rows["A"] == unmasked["A"]


def test_switch_mask_preset(spark, unmasked):
    rows = {r.bidder_id: r for r in B.masked_switch_rates(golden_bids(spark), CFG).collect()}
    for b in ["B", "C", "D"]:
        assert (rows[b].sw_auc, rows[b].sw_dev, rows[b].sw_country, rows[b].sw_ip) == (0, 0, 0, 0)
    assert rows["A"].sw_auc == 0.375


def test_family_queries_agree_with_table(spark, unmasked):
    bids = golden_bids(spark)
    checks = [
        (B.entity_cardinality(bids), ["ip_count", "bid_count"]),
        (B.gap_stats(bids, CFG), B.GAP_STAT_COLUMNS),
        (B.switch_latency(bids, CFG), B.SWITCH_LATENCY_COLUMNS),
        (A.response_stats(bids, CFG), A.RESPONSE_STAT_COLUMNS),
        (A.fast_response_counts(bids, CFG), A.FAST_RESPONSE_COLUMNS),
        (A.auction_wins(bids, CFG), ["win_count", "win_density_bids"]),
        (B.bid_density(bids, CFG), ["bid_density"]),
        (B.country_fractions(bids, CFG), ["cfrac1", "cfrac5"]),
    ]
    for df, cols in checks:
        for r in df.collect():
            for c in cols:
                assert math.isclose(getattr(r, c), getattr(unmasked[r.bidder_id], c), rel_tol=1e-9), (c, r)


def test_fill_values_row(spark):
    r = fill_values(golden_bids(spark), CFG).first()
    U = scale("U")
    assert math.isclose(r.med_sw, 17.5 * U)
    assert math.isclose(r.sd_time_diff, 23.334524 * U, rel_tol=1e-6)
    assert math.isclose(r.density, 0.140896 / U, rel_tol=1e-5)
