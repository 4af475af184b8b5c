"""Auction-side operators: last bids, closed auctions, wins and response delays.

The last bid of an auction is a ``min`` over the struct (-time, bidder_id,
bid_id), an algebraic aggregate combined map-side, so a hot auction never
needs a full sort.  Response delays use the bucketed previous-row operator
over (auction, time bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.config import DEFAULT, BidConfig
from bidlens.functions.expressions import close_window_index, in_close_window
from bidlens.operators.bidders import KEY, busy_bidders, column_medians, fill_from, written_once
from bidlens.operators.quantiles import metric_quantiles
from bidlens.operators.sequence import with_previous
from bidlens.session import checkpointed

RESPONSE_STAT_COLUMNS = ["min_time_diff_auc", "med_time_diff_auc", "var_time_diff_auc"]
FAST_RESPONSE_COLUMNS = ["n_zero_bid_auc", "n_four_bid_auc", "n_eight_bid_auc"]


def last_bid_struct() -> Column:
    """Aggregate picking the last bid: greatest time, then smallest bidder_id, then smallest bid_id."""
    return F.min(F.struct((-F.col("time")).alias("neg_time"), F.col(KEY).alias("bidder_id"), F.col("bid_id")))


def auction_stats(bids: DataFrame) -> DataFrame:
    """Per auction: bid_count, bidder_count, first/last time and the last bid."""
    return bids.groupBy("auction").agg(
        F.count(F.lit(1)).alias("bid_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("max_time"),
        last_bid_struct().alias("_last"),
    )


def last_bid_per_auction(bids: DataFrame) -> DataFrame:
    return bids.groupBy("auction").agg(last_bid_struct().alias("_last")).select(
        "auction", F.col("_last.bid_id").alias("bid_id"), F.col("_last.bidder_id").alias("bidder_id"),
        (-F.col("_last.neg_time")).alias("time"),
    )


def is_closed(config: BidConfig = DEFAULT) -> Column:
    return (F.col("bid_count") > F.lit(config.min_auction_bids)) & in_close_window(F.col("max_time"), config)


def closed_auctions(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    stats = bids.groupBy("auction").agg(F.max("time").alias("max_time"), F.count(F.lit(1)).alias("bid_count"))
    return stats.where(is_closed(config)).select("auction", "max_time", "bid_count")


def wins(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    """Per winning bidder: the number of closed auctions whose last bid is theirs."""
    stats = bids.groupBy("auction").agg(
        F.max("time").alias("max_time"), F.count(F.lit(1)).alias("bid_count"), last_bid_struct().alias("_last")
    )
    return (
        stats.where(is_closed(config))
        .groupBy(F.col("_last.bidder_id").alias(KEY))
        .agg(F.count(F.lit(1)).alias("win_count"))
    )


def auction_wins(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    counts = bids.groupBy(KEY).agg(F.count(F.lit(1)).alias("bid_count"))
    out = counts.join(wins(bids, config), KEY, "left").fillna(0, ["win_count"])
    return out.select(
        KEY, F.col("win_count").cast("long").alias("win_count"),
        (F.col("win_count").cast("double") / F.col("bid_count").cast("double")).alias("win_density_bids"),
    )


def auction_summary(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    stats = bids.groupBy("auction").agg(
        F.count(F.lit(1)).alias("bid_count"),
        F.count_distinct(KEY).alias("bidder_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("max_time"),
        last_bid_struct().alias("_last"),
    )
    return stats.select(
        "auction", "bid_count", "bidder_count", "first_time", F.col("max_time").alias("last_time"),
        F.col("_last.bidder_id").alias("last_bidder"), F.coalesce(is_closed(config), F.lit(False)).alias("closed"),
    )


def last_bid_ties(bids: DataFrame) -> DataFrame:
    """Auctions where several bidders share the final time; the smallest bidder wins the tie."""
    last = bids.groupBy("auction").agg(F.max("time").alias("last_time"))
    at_last = bids.select("auction", KEY, "time").join(last, "auction").where(F.col("time") == F.col("last_time"))
    return (
        at_last.groupBy("auction", "last_time")
        .agg(F.count_distinct(KEY).alias("tied_bidders"), F.min(KEY).alias("winner"))
        .where(F.col("tied_bidders") >= 2)
    )


def close_window_report(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    stats = bids.groupBy("auction").agg(F.max("time").alias("max_time"), F.count(F.lit(1)).alias("bid_count"))
    tagged = stats.withColumn("close_window", close_window_index(F.col("max_time"), config)).where(
        F.col("close_window").isNotNull()
    )
    closed = F.col("bid_count") > F.lit(config.min_auction_bids)
    counts = tagged.groupBy("close_window").agg(
        F.count(F.lit(1)).alias("auctions"),
        F.count_if(closed).alias("closed"),
        F.coalesce(F.sum(F.when(closed, F.col("bid_count"))), F.lit(0)).cast("long").alias("closed_bids"),
    )
    spark = bids.sparkSession
    windows = spark.range(1, len(config.close_windows) + 1).select(F.col("id").cast("int").alias("close_window"))
    return (
        windows.join(F.broadcast(counts), "close_window", "left")
        .fillna(0, ["auctions", "closed", "closed_bids"])
        .select("close_window", "auctions", "closed", "closed_bids")
    )


def auction_sequence(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    """Every bid with ``delay``: time since the auction's previous bid, whoever placed it.

    Auction order is (time, bidder_id, bid_id); the first bid of an auction has none.
    """
    seq = with_previous(
        bids.select("bid_id", "auction", KEY, "time"), ["auction"], ["time", KEY, "bid_id"], [],
        config.sequence_partition_rows,
    )
    return seq.select("bid_id", "auction", KEY, "time", (F.col("time") - F.col("prev_time")).alias("delay"))


def auction_response_delays(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    return auction_sequence(bids, config).select("bid_id", "auction", KEY, "delay")


def response_aggs(config: BidConfig = DEFAULT) -> list[Column]:
    d, u = F.col("delay"), config.gap_unit
    return [
        F.min("delay").cast("double").alias("min_time_diff_auc"),
        F.var_samp("delay").alias("var_time_diff_auc"),
        F.count_if(d == 0).alias("n_zero_bid_auc"),
        F.count_if((d > 0) & (d < F.lit(4 * u))).alias("n_four_bid_auc"),
        F.count_if((d > 0) & (d < F.lit(8 * u))).alias("n_eight_bid_auc"),
    ]


def delay_quantile_values(aseq: DataFrame) -> DataFrame:
    return aseq.where(F.col("delay").isNotNull()).select(
        KEY, F.lit("delay").alias("metric"), F.col("delay").alias("v"), "bid_id"
    )


DELAY_QUANTILES = {"med_time_diff_auc": ("delay", 0.5)}


def response_table(aseq: DataFrame, config: BidConfig = DEFAULT, busy: DataFrame | None = None) -> DataFrame:
    """Per bidder of the log: unfilled response statistics and fast-response counts."""
    aggs = aseq.groupBy(KEY).agg(*response_aggs(config))
    med = metric_quantiles(delay_quantile_values(aseq), [KEY], "metric", "v", ["bid_id"], DELAY_QUANTILES,
                           partitions=config.quantile_partitions, hot_threshold=config.quantile_hot_group,
                           hot_keys=busy)
    return aggs.join(med, KEY, "left")


def response_stats(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    busy = busy_bidders(bids, config)
    table = written_once(auction_sequence(bids, config), lambda seq: response_table(seq, config, busy))
    fills = column_medians(table, RESPONSE_STAT_COLUMNS, config)
    return fill_from(table, fills, {c: c for c in RESPONSE_STAT_COLUMNS}).select(KEY, *RESPONSE_STAT_COLUMNS)


def fast_response_counts(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    return auction_sequence(bids, config).groupBy(KEY).agg(*response_aggs(config)).select(KEY, *FAST_RESPONSE_COLUMNS)


def bidder_auction_counts(bids: DataFrame) -> DataFrame:
    pairs = bids.groupBy(KEY, "auction").agg(
        F.count(F.lit(1)).alias("bids"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    last = last_bid_per_auction(bids).select("auction", F.col(KEY).alias("_winner"))
    out = pairs.join(last, "auction", "left")
    return out.select(
        KEY, "auction", "bids", "first_time", "last_time",
        F.coalesce(F.col(KEY) == F.col("_winner"), F.lit(False)).alias("placed_last"),
    )


def auction_bid_velocity(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    """Per auction: bids, active hours, bids per active hour and the share placed in its last hour.

    The last hour is the hour of log clock up to and including the auction's
    last bid.  Bids per hour is null for an auction whose bids share one time.
    Bids are first counted per (auction, time), which collapses the many exact
    ties map-side; those counts give the per-auction bounds and are joined
    back to them on the auction key to count the last hour, the adaptive
    planner splitting a hot auction's rows if they outgrow a partition.
    """
    hour = config.hour_ticks
    at = bids.groupBy("auction", "time").agg(F.count(F.lit(1)).alias("_n"))
    bounds = at.groupBy("auction").agg(
        F.sum("_n").alias("bids"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    late = (
        at.join(bounds.select("auction", "last_time"), "auction")
        .where(F.col("time") > F.col("last_time") - F.lit(hour))
        .groupBy("auction").agg(F.sum("_n").alias("_late"))
    )
    span = (F.col("last_time") - F.col("first_time")).cast("double") / F.lit(float(hour))
    return bounds.join(late, "auction").select(
        "auction", F.col("bids").cast("long").alias("bids"), "first_time", "last_time",
        span.alias("active_hours"),
        F.when(F.col("last_time") > F.col("first_time"), F.col("bids").cast("double") / span).alias("bids_per_hour"),
        (F.col("_late").cast("double") / F.col("bids").cast("double")).alias("last_hour_share"),
    )


def without_bots(bids: DataFrame, train: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    """Per auction: bids, those of labelled bots, and the last bidder with and without them."""
    bots = train.where(F.col("outcome") == 1).select(KEY).distinct().withColumn("_bot", F.lit(True))
    placed = bids.groupBy("auction", KEY).agg(F.count(F.lit(1)).alias("_n"), F.max("time").alias("_time"))
    placed = placed.join(bots, KEY, "left")
    bot, last = F.col("_bot").isNotNull(), F.struct((-F.col("_time")).alias("neg_time"), F.col(KEY))
    per = placed.groupBy("auction").agg(
        F.sum("_n").alias("bid_count"), F.coalesce(F.sum(F.when(bot, F.col("_n"))), F.lit(0)).alias("bot_bids"),
        F.max("_time").alias("max_time"), F.min(last).alias("_last"), F.min(F.when(~bot, last)).alias("_other"),
    )
    return per.select(
        "auction", F.col("bid_count").alias("bids"), "bot_bids", F.coalesce(is_closed(config), F.lit(False)).alias("closed"),
        F.col(f"_last.{KEY}").alias("last_bidder"), F.col(f"_other.{KEY}").alias("last_other_bidder"),
    )


def first_bid_lead(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    """Per bidder: auctions it opened, and the median time from an auction's first bid to its own first bid there."""
    joins = bids.groupBy("auction", KEY).agg(F.min("time").alias("_time"))
    opening = joins.groupBy("auction").agg(F.min(F.struct("_time", KEY)).alias("_first"))
    delays = checkpointed(joins.join(opening, "auction").select(
        KEY, "auction", (F.col("_time") - F.col("_first._time")).alias("delay"),
        F.col(KEY).eqNullSafe(F.col(f"_first.{KEY}")).alias("opens"),
    ))
    counts = delays.groupBy(KEY).agg(F.count(F.lit(1)).alias("auctions"), F.count_if("opens").alias("opened"))
    values = delays.select(KEY, "auction", F.lit("delay").alias("metric"), F.col("delay").alias("v"))
    medians = metric_quantiles(values, [KEY], "metric", "v", ["auction"], {"med_join_delay": ("delay", 0.5)},
                               partitions=config.quantile_partitions, hot_threshold=config.quantile_hot_group)
    return counts.join(medians, KEY, "left").select(
        KEY, "auctions", "opened", (F.col("opened") / F.col("auctions")).alias("open_share"), "med_join_delay"
    )
