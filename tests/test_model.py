"""Forest wiring on a small planted signal (bidders and bids made up for the test)."""

import random

import pytest

from bidlens.config import BidConfig, ForestConfig
from bidlens.model import sets as S
from bidlens.plans.features import FEATURE_COLUMNS, bidder_features
from tests.fixtures import BID_DDL

SMALL = ForestConfig(num_trees=12, sweep_mtry=(2, 3), parallelism=4)


@pytest.fixture(scope="module")
def world(spark):
    rng = random.Random(2)
    bids, train, test = [], [], []
    bid_id = 0
    for b in range(60):
        bot = b % 4 == 0
        name = f"u{b:03d}"
        t = 9_640_000_000_000_000 + b * 10 ** 12
        for _ in range(rng.randint(3, 15)):
            bid_id += 1
            t += rng.randint(1, 3) * 10 ** 6 if bot else rng.randint(1, 50) * 10 ** 10
            bids.append((bid_id, name, f"a{rng.randint(0, 9)}", None, f"d{rng.randint(0, 3)}", t,
                         "ng" if bot else "us", f"i{rng.randint(0, 5)}", "u"))
        (train if b < 44 else test).append((name, "p", "a") + ((int(bot),) if b < 44 else ()))
    train += [("nobids", "p", "a", 1), (train[0][0], "p", "a", None)]
    test += [("ghost", "p", "a")]
    bids = spark.createDataFrame(bids, BID_DDL)
    train = spark.createDataFrame(train, "bidder_id string, payment_account string, address string, outcome int")
    test = spark.createDataFrame(test, "bidder_id string, payment_account string, address string")
    feats = bidder_features(bids, BidConfig())
    return bids, train, test, feats


def test_sets_partition_the_rosters(world):
    bids, train, test, feats = world
    ts = S.training_set(train, feats)
    assert ts.count() == 44 and ts.columns == ["bidder_id", "outcome"] + FEATURE_COLUMNS
    assert S.scoring_set(test, feats).count() == 16
    cold = S.cold_start_scores(test, bids).collect()
    assert [(r.bidder_id, r.prediction) for r in cold] == [("ghost", 0.0)]
    vec = S.predictor_vectors(ts, exclude=["tottime"]).first()
    assert len(vec.features) == 36 and vec.label in (0.0, 1.0)
