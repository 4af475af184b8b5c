"""Physical plans: built-in expressions only, pruned scans, bounded window partitions."""

import os

from bidlens.config import BidConfig
from bidlens.operators import auctions as A
from bidlens.operators import bidders as B
from bidlens.operators.diagnostics import bid_log_checks, repeated_bids
from bidlens.operators.quantiles import grouped_quantiles
from bidlens.plans.features import raw_bidder_table
from bidlens.sources.tables import read_bids


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _joins(df):
    plan = _plan(df)
    return [kind for kind, name in (("left_anti", "LeftAnti"), ("left_semi", "LeftSemi")) if name in plan]


def test_feature_plan_has_no_python_and_prunes_the_scan(spark, data_dir):
    bids = read_bids(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(raw_bidder_table(bids))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "merchandise" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_busy_keys_get_bucketed_windows(spark, data_dir):
    bids = read_bids(spark, os.path.join(data_dir, "sf0.001"))
    plain = _plan(B.bidder_sequence(bids, BidConfig()))
    split = _plan(B.bidder_sequence(bids, BidConfig(sequence_partition_rows=50)))
    assert "_seq_bucket" not in plain
    assert "_seq_bucket" in split and "BroadcastHashJoin" in split


def test_last_bid_is_a_partial_aggregate_not_a_sort(spark, data_dir):
    bids = read_bids(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(A.last_bid_per_auction(bids))
    assert "Window" not in plan


def test_statistics_read_one_kept_pass_without_long_text(spark, data_dir):
    bids = read_bids(spark, os.path.join(data_dir, "sf0.001"))
    plans = []

    def build(seq):
        table = B._gap_table(seq, BidConfig(), switching=False)
        plans.append(_plan(table))
        return table

    B.written_once(B.bidder_sequence(bids).select(*B.SEQUENCE_COLUMNS), build)
    assert "InMemoryTableScan" in plans[0]
    assert "url" not in plans[0] and "merchandise" not in plans[0]


def test_values_of_a_busy_group_are_not_gathered_by_a_join(spark):
    # made-up values: one group above the limit for sorting in one task, one below
    df = spark.range(60).selectExpr("if(id < 50, 'busy', 'quiet') g", "id % 7 v", "id")
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables whose size Spark does not know
    try:
        plan = _plan(grouped_quantiles(df, ["g"], "v", ["id"], [0.5], hot_threshold=20))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_long_texts_are_grouped_only_where_contents_repeat(spark, data_dir):
    bids = read_bids(spark, os.path.join(data_dir, "sf0.001"))
    assert "left_semi" in _joins(repeated_bids(bids)) and "left_semi" in _joins(bid_log_checks(bids))
