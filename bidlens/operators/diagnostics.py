"""Diagnostics over the bid log: cardinalities, shares, repeats, lateness and load.

All are single-pass aggregates with map-side combining; the only ordered
operation, lateness, is split into blocks of bids so no task sees the whole log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.config import DEFAULT, BidConfig
from bidlens.functions.expressions import int_div, period
from bidlens.operators.ranks import earlier_blocks, in_order
from bidlens.session import checkpointed
from bidlens.sources.tables import BID_COLUMNS

KEY = "bidder_id"
PROFILE_COLUMNS = ["bidder_id", "auction", "merchandise", "device", "time", "country", "ip", "url"]
CONTENT_COLUMNS = [c for c in BID_COLUMNS if c != "bid_id"]
# Hashes of repeated contents are joined to the bids by broadcast up to this many.
BROADCAST_HASHES = 1_000_000


def column_cardinality(bids: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Distinct non-null values of each column, as (column, n_distinct) rows."""
    wide = bids.agg(*[F.count_distinct(F.col(c)).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stack}) as (column, n_distinct)")


def _total(bids: DataFrame) -> DataFrame:
    return bids.agg(F.count(F.lit(1)).alias("_total"))


def country_share(bids: DataFrame) -> DataFrame:
    counts = bids.groupBy("country").agg(F.count(F.lit(1)).alias("bids"))
    return counts.crossJoin(F.broadcast(_total(bids))).select(
        "country", "bids", (F.col("bids") / F.col("_total")).alias("share")
    )


def top_countries(bids: DataFrame, k: int = 5) -> DataFrame:
    """The k non-null country values with the largest share of all rows (a top-k report)."""
    return (
        country_share(bids)
        .where(F.col("country").isNotNull())
        .orderBy(F.desc("share"), F.asc("country"))
        .limit(k)
        .select("country", "share")
    )


def ranked_top_countries(bids: DataFrame, k: int = 5) -> DataFrame:
    """Top countries with their rank, 1 for the largest share."""
    top = top_countries(bids, k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("share"), F.asc("country"))))


def top_bidders(bids: DataFrame, k: int = 10) -> DataFrame:
    counts = bids.groupBy(KEY).agg(F.count(F.lit(1)).alias("bid_count"))
    top = counts.orderBy(F.desc("bid_count"), F.asc(KEY)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("bid_count"), F.asc(KEY))))


def period_summary(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    return (
        bids.withColumn("period", period(F.col("time"), config.period_cuts))
        .where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("bids"),
            F.count_distinct(KEY).alias("bidders"),
            F.count_distinct("auction").alias("auctions"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def _repeated_contents(bids: DataFrame) -> DataFrame:
    """Contents (every column but bid_id, nulls equal) on two or more rows, with their first id and number of rows.

    Counting hashes first leaves few rows whose long texts have to be grouped.
    """
    hashed = bids.select("*", F.xxhash64(*CONTENT_COLUMNS).alias("_hash"))
    again = checkpointed(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash"))
    again = F.broadcast(again) if again.count() <= BROADCAST_HASHES else again
    return (
        hashed.join(again, "_hash", "left_semi")
        .groupBy(*CONTENT_COLUMNS)
        .agg(F.min("bid_id").alias("first_bid_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def repeated_bids(bids: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but bid_id (nulls equal), with their first id."""
    return _repeated_contents(bids).select("first_bid_id", KEY, "auction", "time", "copies")


def late_arrivals(bids: DataFrame) -> DataFrame:
    """Bids whose time is below the greatest time of some bid logged before them.

    Bids in bid_id order lie in blocks of about equal size: each block's greatest time goes on to all later
    blocks, and a window inside each block finishes the running maximum.
    """
    placed = in_order(bids.select("bid_id", KEY, "time"), [F.col("bid_id")])
    blocks = placed.groupBy("block").agg(F.max("time").alias("_most"))
    earlier = blocks.select("block", F.max("_most").over(earlier_blocks()).alias("_before"))
    inside = Window.partitionBy("block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    scanned = placed.withColumn("_prev", F.max("time").over(inside)).join(F.broadcast(earlier), "block")
    prev = F.greatest(F.col("_prev"), F.col("_before"))
    return scanned.where(prev > F.col("time")).select("bid_id", KEY, "time", (prev - F.col("time")).alias("lateness"))


def bid_log_checks(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    on_cut = F.col("time").isin(*config.period_cuts)
    counts = bids.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(KEY).isNull() | F.col("auction").isNull() | F.col("time").isNull()).alias("null_keys"),
        F.count_if(on_cut).alias("on_cut"),
        F.count_if(F.col("country").isNull()).alias("null_country"),
        F.count_if(F.col("country") == "").alias("empty_country"),
        F.count_if(F.col("device").isNull()).alias("null_device"),
        F.count_if(F.col("ip").isNull()).alias("null_ip"),
        F.count_if(F.col("url").isNull()).alias("null_url"),
    )
    ids = bids.groupBy("bid_id").agg(F.count(F.lit(1)).alias("_n")).agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_bid_ids"))
    contents = _repeated_contents(bids).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_content"))
    return counts.crossJoin(ids).crossJoin(contents).select(
        "rows", "repeated_bid_ids",
        "null_keys", "on_cut", "null_country", "empty_country", "null_device", "null_ip", "null_url",
        "repeated_content",
    )


def shared_ips(bids: DataFrame) -> DataFrame:
    return (
        bids.where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.count_distinct(KEY).alias("bidders"), F.count(F.lit(1)).alias("bids"),
             F.count_distinct("country").alias("countries"))
        .where(F.col("bidders") >= 2)
    )


def shared_devices(bids: DataFrame) -> DataFrame:
    return (
        bids.where(F.col("device").isNotNull())
        .groupBy("device")
        .agg(F.count_distinct(KEY).alias("bidders"), F.count(F.lit(1)).alias("bids"),
             F.count_distinct("auction").alias("auctions"))
        .where(F.col("bidders") >= 2)
    )


def hour_of(time_col: str = "time", config: BidConfig = DEFAULT):
    """Hour of the log clock: exact integer division of the tick count."""
    return int_div(time_col, config.hour_ticks)


def bid_volume_by_hour(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    return (
        bids.groupBy(hour_of("time", config).alias("hour"))
        .agg(F.count(F.lit(1)).alias("bids"), F.count_distinct(KEY).alias("bidders"),
             F.count_distinct("auction").alias("auctions"), F.min("time").alias("_first"))
        .select("hour", "bids", "bidders", "auctions", period(F.col("_first"), config.period_cuts).alias("period"))
    )
