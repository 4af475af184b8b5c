"""Pairs of accounts, lookalikes of bots and the comparison of models against plain versions (rows made up for the test)."""

import random
from collections import Counter
from bidlens.model.lookalikes import lookalikes
from bidlens.plans.features import FEATURE_COLUMNS
from tests.fixtures import BID_DDL
from tests.test_own_samples import training


def _log(spark, rows):
    return spark.createDataFrame([(i, b, a, None, d, t, None, ip, None) for i, (b, a, t, d, ip) in enumerate(rows)], BID_DDL)


def test_lookalikes_match_brute_force(training, monkeypatch):
    monkeypatch.setattr("bidlens.model.lookalikes.BLOCK_BOTS", 4)
    rows = {r.bidder_id: r for r in training.collect()}
    places = {b: [sum(o[c] <= r[c] for o in rows.values()) for c in FEATURE_COLUMNS] for b, r in rows.items()}
    roster = training.select("bidder_id", "outcome").where("bidder_id < 'b050'")
    roster = roster.unionByName(roster.limit(3))
    bots = [b for b in rows if b < "b050" and rows[b].outcome == 1]
    want = Counter()
    for bot in bots:
        near = sorted((sum(abs(x - y) for x, y in zip(places[bot], places[b])), b) for b in rows if b >= "b050")
        want.update((bot, n, b, d) for n, (d, b) in enumerate(near[:10], 1))
    assert Counter(tuple(r) for r in lookalikes(training.drop("outcome"), roster).collect()) == want
    assert lookalikes(training.drop("outcome"), roster.limit(0)).count() == 0
