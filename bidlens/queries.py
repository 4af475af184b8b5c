"""Every job of the library as a function of (spark, folder).

``folder`` holds the input tables as ``<name>.parquet``.  Each function
returns a DataFrame; jobs that must write tables put them in a fresh folder
under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.config import DEFAULT
from bidlens.model import sets as S
from bidlens.model.drift import feature_drift
from bidlens.model.lookalikes import lookalikes
from bidlens.operators import auctions as A
from bidlens.operators import bidders as B
from bidlens.operators import diagnostics as D
from bidlens.plans import features as FT
from bidlens.session import run_folder, stored
from bidlens.sources.tables import (BID_SCHEMA, UPLOAD_SCHEMA, read_bids, read_network_bids, read_test, read_train, read_uploads,
                                    read_votes, table_path)


# Files that wait for a stream are taken in together up to this size, so many small ones are not a batch each.
STREAM_BATCH_BYTES = 1 << 30


def _bids(spark, folder):
    return read_bids(spark, folder)


def _features(spark, folder):
    return FT.bidder_features(_bids(spark, folder), DEFAULT)


def _training(spark, folder):
    return S.training_set(read_train(spark, folder), _features(spark, folder))


def _stored_training(spark, folder):
    return stored(_training(spark, folder), "training")


# ---- bidder features ----

def entity_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return B.entity_cardinality(_bids(spark, folder))


def assign_periods(spark, folder):
    return B.assign_periods(_bids(spark, folder))


def period_activity(spark, folder):
    return B.period_activity(_bids(spark, folder))


def active_time(spark, folder):
    return B.active_time(_bids(spark, folder))


def bid_density(spark, folder):
    return B.bid_density(_bids(spark, folder))


def bidder_gaps(spark, folder):
    return B.bidder_gaps(_bids(spark, folder))


def gap_stats(spark, folder):
    return B.gap_stats(_bids(spark, folder))


def fast_bid_counts(spark, folder):
    return B.fast_bid_counts(_bids(spark, folder))


def masked_gap_features(spark, folder):
    return B.masked_gap_features(_bids(spark, folder))


def bidder_switch_flags(spark, folder):
    return B.bidder_switch_flags(_bids(spark, folder))


def switch_rates(spark, folder):
    return B.switch_rates(_bids(spark, folder))


def masked_switch_rates(spark, folder):
    return B.masked_switch_rates(_bids(spark, folder))


def switch_latency(spark, folder):
    return B.switch_latency(_bids(spark, folder))


def country_counts(spark, folder):
    return B.country_counts(_bids(spark, folder))


def country_fractions(spark, folder):
    return B.country_fractions(_bids(spark, folder))


def fast_bidder_profile(spark, folder):
    return B.fast_bidder_profile(_bids(spark, folder))


# ---- auctions ----

def last_bid_per_auction(spark, folder):
    return A.last_bid_per_auction(_bids(spark, folder))


def closed_auctions(spark, folder):
    return A.closed_auctions(_bids(spark, folder))


def auction_wins(spark, folder):
    return A.auction_wins(_bids(spark, folder))


def auction_summary(spark, folder):
    return A.auction_summary(_bids(spark, folder))


def last_bid_ties(spark, folder):
    return A.last_bid_ties(_bids(spark, folder))


def auction_response_delays(spark, folder):
    return A.auction_response_delays(_bids(spark, folder))


def response_stats(spark, folder):
    return A.response_stats(_bids(spark, folder))


def fast_response_counts(spark, folder):
    return A.fast_response_counts(_bids(spark, folder))


def bidder_auction_counts(spark, folder):
    return A.bidder_auction_counts(_bids(spark, folder))


def close_window_report(spark, folder):
    return A.close_window_report(_bids(spark, folder))


# ---- diagnostics ----

def column_cardinality(spark, folder):
    return D.column_cardinality(_bids(spark, folder))


def top_countries(spark, folder):
    return D.top_countries(_bids(spark, folder))


def country_share(spark, folder):
    return D.country_share(_bids(spark, folder))


def period_summary(spark, folder):
    return D.period_summary(_bids(spark, folder))


def repeated_bids(spark, folder):
    return D.repeated_bids(_bids(spark, folder))


def late_arrivals(spark, folder):
    return D.late_arrivals(_bids(spark, folder))


def top_bidders(spark, folder):
    return D.top_bidders(_bids(spark, folder))


def bid_log_checks(spark, folder):
    return D.bid_log_checks(_bids(spark, folder))


def bidder_ip_prefix_counts(spark, folder):
    return B.ip_prefix_counts(_bids(spark, folder))


def bidder_merchandise_mix(spark, folder):
    return B.merchandise_mix(_bids(spark, folder))


def bidder_auction_concurrency(spark, folder):
    return B.auction_concurrency(_bids(spark, folder))


def bidder_url_concentration(spark, folder):
    return B.url_concentration(_bids(spark, folder))


def auction_bid_velocity(spark, folder):
    return A.auction_bid_velocity(_bids(spark, folder))


def shared_ips(spark, folder):
    return D.shared_ips(_bids(spark, folder))


def shared_devices(spark, folder):
    return D.shared_devices(_bids(spark, folder))


def bid_volume_by_hour(spark, folder):
    return D.bid_volume_by_hour(_bids(spark, folder))


# ---- approximations ----


# ---- feature table ----

def bidder_feature_table(spark, folder):
    out = run_folder(spark, "bidder_feature_table")
    FT.write_features(_features(spark, folder), os.path.join(out, "features"), os.path.join(out, "features_csv"))
    return spark.read.parquet(os.path.join(out, "features"))


def fill_values(spark, folder):
    return FT.fill_values(_bids(spark, folder))


def feature_table_checks(spark, folder):
    bids = _bids(spark, folder)
    checks = FT.checkpointed(FT.feature_table_checks(bids, FT.bidder_features(bids)))
    FT.assert_feature_table(checks)
    return checks


# ---- uploads ----


# ---- bots and the accounts around them ----

def auctions_without_bots(spark, folder):
    """How many bids known bots placed in each auction, and who would have bid last without them."""
    return A.without_bots(_bids(spark, folder), read_train(spark, folder), DEFAULT)


def bidder_first_bid_lead(spark, folder):
    """How often each bidder opens an auction and how soon it joins."""
    return A.first_bid_lead(_bids(spark, folder), DEFAULT)


def bot_lookalikes(spark, folder):
    """For each known bot, the ten unlabelled bidders that behave most like it."""
    return lookalikes(_features(spark, folder), read_train(spark, folder))


# ---- rosters and model ----

def training_set(spark, folder):
    return _training(spark, folder)


def scoring_set(spark, folder):
    return S.scoring_set(read_test(spark, folder), _features(spark, folder))


def cold_start_scores(spark, folder):
    return S.cold_start_scores(read_test(spark, folder), _bids(spark, folder), DEFAULT.default_score)


def predictor_vectors(spark, folder):
    return S.predictor_vectors(_training(spark, folder))


def roster_checks(spark, folder):
    return S.roster_checks(read_train(spark, folder), read_test(spark, folder), _bids(spark, folder))


def label_balance(spark, folder):
    return S.label_balance(read_train(spark, folder), _bids(spark, folder))


def feature_profile_by_label(spark, folder):
    return S.feature_profile_by_label(_training(spark, folder))


def train_test_drift(spark, folder):
    """How far each feature's distribution differs between labelled and test bidders."""
    features = stored(_features(spark, folder), "features")
    return feature_drift(S.training_set(read_train(spark, folder), features), S.scoring_set(read_test(spark, folder), features))


# ---- streams ----
