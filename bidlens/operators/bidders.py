"""Per-bidder behavioural features built from the bidder's own bid sequence.

Families: distinct-entity counts, active time per period, gaps between
consecutive bids (statistics and fast-bid bands), attribute switching between
consecutive bids and the gap across a switch, and country fractions.  Each
family exposes its aggregate expressions so the full feature table computes
them in one ``groupBy("bidder_id")`` over one windowed pass of the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.config import DEFAULT, BidConfig
from bidlens.functions.expressions import INF, changed, period
from bidlens.operators.quantiles import metric_quantiles
from bidlens.operators.sequence import with_previous
from bidlens.session import checkpointed

KEY = "bidder_id"
ENTITY_COLUMNS = {"ip_count": "ip", "dev_count": "device", "auc_count": "auction",
                  "cou_count": "country", "url_count": "url"}
SWITCH_ATTRS = {"auc": "auction", "dev": "device", "country": "country", "ip": "ip"}
GAP_STAT_COLUMNS = ["max_time_diff", "q3_time_diff", "q1_time_diff", "med_time_diff", "sd_time_diff"]
FAST_COLUMNS = ["n_zero_bid", "n_four_bid", "n_eight_bid"]
SWITCH_RATE_COLUMNS = [f"sw_{a}" for a in SWITCH_ATTRS]
SWITCH_LATENCY_COLUMNS = [f"med_sw_{a}" for a in SWITCH_ATTRS]
# What per-bidder statistics need of ``bidder_sequence``; the long text columns are not among it.
SEQUENCE_COLUMNS = [KEY, "bid_id", "time", "country", "gap", *SWITCH_RATE_COLUMNS, "pair"]


def with_period(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    return bids.withColumn("period", period(F.col("time"), config.period_cuts))


def bidder_sequence(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    """Every bid with its gap to the bidder's previous bid and the change flags.

    Order within a bidder is (time, bid_id).  ``gap`` and the ``sw_*`` flags
    are null on a bidder's first bid; a flag is also null when either side is
    null.  ``pair`` marks gaps below ``max_switch_gap`` (switching pairs).
    """
    seq = with_previous(
        bids, [KEY], ["time", "bid_id"], list(SWITCH_ATTRS.values()),
        config.sequence_partition_rows,
    )
    flags = {f"sw_{a}": changed(F.col(c), F.col(f"prev_{c}")) for a, c in SWITCH_ATTRS.items()}
    seq = seq.select(
        *[c for c in bids.columns],
        (F.col("time") - F.col("prev_time")).alias("gap"),
        *[e.alias(n) for n, e in flags.items()],
    )
    return seq.withColumn("pair", F.col("gap") < F.lit(config.max_switch_gap))


def written_once(seq: DataFrame, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The per-bidder table that ``build`` makes of a windowed pass, checkpointed.

    The pass is kept (memory, then disk) while the table is built, as aggregates and quantiles
    both read it, so its sort and window run once.
    """
    seq = seq.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return checkpointed(build(seq))
    finally:
        seq.unpersist()


# ---- aggregate expressions over bidder_sequence, grouped by bidder ----

def entity_counts(df: DataFrame) -> DataFrame:
    """Per bidder: distinct values of each entity column, a null counting as one value.

    Each row becomes one (bidder, kind, value) pair per entity column; the
    pairs are deduplicated (map-side first, then by a shuffle on the whole
    pair, so one very active bidder spreads over its values) and counted per
    bidder.  This keeps the wide per-bidder aggregate free of distinct
    aggregates, which Spark would otherwise plan as one expanded copy of every
    row per distinct column.
    """
    items = [F.struct(F.lit(n).alias("_kind"), F.col(c).alias("_value")) for n, c in ENTITY_COLUMNS.items()]
    pairs = df.select(KEY, F.inline(F.array(*items))).distinct()
    return pairs.groupBy(KEY).agg(*[F.count_if(F.col("_kind") == F.lit(n)).alias(n) for n in ENTITY_COLUMNS])


def with_entity_counts(df: DataFrame, table: DataFrame) -> DataFrame:
    """``table`` (one row per bidder of ``df``) with the five entity counts in front of its other columns.

    ``df`` should be the bids as read, not a windowed pass over them, so the
    counts come from a plain scan and the window is computed only once.
    """
    rest = [c for c in table.columns if c != KEY]
    return table.join(entity_counts(df), KEY).select(KEY, *ENTITY_COLUMNS, *rest)


def bid_count_agg() -> Column:
    return F.count(F.lit(1)).alias("bid_count")


def active_time_aggs(config: BidConfig = DEFAULT) -> list[Column]:
    """tottime, plus ``in_period`` (bids that lie inside some period)."""
    n_periods = len(config.period_cuts) + 1
    p = period(F.col("time"), config.period_cuts)
    spans = [
        F.coalesce(F.max(F.when(p == i, F.col("time"))) - F.min(F.when(p == i, F.col("time"))), F.lit(0))
        for i in range(1, n_periods + 1)
    ]
    total = spans[0]
    for s in spans[1:]:
        total = total + s
    return [total.cast("long").alias("tottime"), F.count(p).alias("in_period")]


def gap_aggs() -> list[Column]:
    return [
        F.max("gap").cast("double").alias("max_time_diff"),
        F.stddev_samp("gap").alias("sd_time_diff"),
    ]


def fast_aggs(config: BidConfig = DEFAULT) -> list[Column]:
    g, u = F.col("gap"), config.gap_unit
    return [
        F.count_if(g == 0).alias("n_zero_bid"),
        F.count_if((g > 0) & (g < F.lit(4 * u))).alias("n_four_bid"),
        F.count_if((g >= F.lit(4 * u)) & (g < F.lit(8 * u))).alias("n_eight_bid"),
    ]


def switch_rate_aggs() -> list[Column]:
    """Share of pairs that switched; 0 without pairs or if any pair has a null side."""
    pair = F.col("pair") == F.lit(True)
    pairs = F.count_if(pair)
    out = []
    for a in SWITCH_ATTRS:
        flag = F.col(f"sw_{a}")
        rate = F.when(pairs == 0, F.lit(0.0)).when(F.count_if(pair & flag.isNull()) > 0, F.lit(0.0)).otherwise(
            F.sum(F.when(pair, flag)).cast("double") / pairs.cast("double")
        )
        out.append(rate.alias(f"sw_{a}"))
    return out


def country_fraction_aggs(config: BidConfig = DEFAULT) -> list[Column]:
    n = F.count(F.lit(1)).cast("double")
    return [
        (F.count_if(F.col("country") == F.lit(c)).cast("double") / n).alias(f"cfrac{i}")
        for i, c in enumerate(config.countries, start=1)
    ]


# ---- quantile inputs ----

def gap_quantile_values(seq: DataFrame, switching: bool = True) -> DataFrame:
    """Long table (bidder_id, metric, v, bid_id) of the values whose quantiles are needed."""
    items = [F.struct(F.lit("gap").alias("metric"), F.col("gap").alias("v"))]
    if switching:
        for a in SWITCH_ATTRS:
            keep = (F.col("pair") == F.lit(True)) & (F.col(f"sw_{a}") == 1)
            items.append(F.struct(F.lit(f"sw_{a}").alias("metric"), F.when(keep, F.col("gap")).alias("v")))
    return (
        seq.where(F.col("gap").isNotNull())
        .select(KEY, "bid_id", F.explode(F.array(*items)).alias("_m"))
        .select(KEY, F.col("_m.metric").alias("metric"), F.col("_m.v").alias("v"), "bid_id")
        .where(F.col("v").isNotNull())
    )


GAP_QUANTILES = {
    "q3_time_diff": ("gap", 0.75),
    "q1_time_diff": ("gap", 0.25),
    "med_time_diff": ("gap", 0.5),
}
SWITCH_QUANTILES = {f"med_sw_{a}": (f"sw_{a}", 0.5) for a in SWITCH_ATTRS}


def busy_bidders(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    """Bidders with more bids than the limit for sorting a group in one task.

    A bidder has fewer gaps, switch gaps or auction delays than bids, so these
    are a superset of the groups that need ranking, found by a cheap count.
    """
    return (
        bids.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > F.lit(config.quantile_hot_group)).select(KEY)
    )


def bidder_quantiles(values: DataFrame, columns: dict, config: BidConfig = DEFAULT,
                     busy: DataFrame | None = None) -> DataFrame:
    return metric_quantiles(values, [KEY], "metric", "v", ["bid_id"], columns,
                            partitions=config.quantile_partitions, hot_threshold=config.quantile_hot_group,
                            hot_keys=busy)


# ---- fills ----

def column_medians(df: DataFrame, columns: list[str], config: BidConfig = DEFAULT) -> DataFrame:
    """One row: the exact median of each column over the rows where it is defined.

    Null and NaN cells are skipped; a column with no defined cell gives null.
    """
    items = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("v")) for c in columns]
    long = (
        df.select(KEY, F.explode(F.array(*items)).alias("_m"))
        .select(KEY, F.col("_m.metric").alias("metric"), F.col("_m.v").alias("v"))
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
    )
    medians = metric_quantiles(long, [], "metric", "v", [KEY], {c: (c, 0.5) for c in columns},
                               partitions=config.quantile_partitions, hot_threshold=config.quantile_hot_group)
    # a one-row frame even when every column is empty
    spark = df.sparkSession
    blank = spark.range(1).select(*[F.lit(None).cast("double").alias(c) for c in columns])
    return blank.unionByName(medians).agg(*[F.max(c).alias(c) for c in columns])


def density_raw(config: BidConfig = DEFAULT) -> Column:
    """bid_count / tottime; +infinity for no active time, 0 when no bid lies in a period."""
    return (
        F.when(F.col("in_period") == 0, F.lit(0.0))
        .when(F.col("tottime") == 0, F.lit(INF))
        .otherwise(F.col("bid_count").cast("double") / F.col("tottime").cast("double"))
    )


def density_fill(raw_table: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    """One row ``density``: median of raw density over bidders with some in-period bid.

    Infinities take part; if the median is infinite, the median of the finite
    values is used instead, or 0 when there are none.
    """
    t = raw_table.where(F.col("in_period") > 0).select(
        KEY, F.col("raw_density").alias("all_d"),
        F.when(F.col("raw_density") != F.lit(INF), F.col("raw_density")).alias("finite_d"),
    )
    m = column_medians(t, ["all_d", "finite_d"], config)
    return m.select(
        F.when(F.col("all_d").isNull(), F.lit(0.0))
        .when(F.col("all_d") == F.lit(INF), F.coalesce(F.col("finite_d"), F.lit(0.0)))
        .otherwise(F.col("all_d")).alias("density")
    )


def fill_from(df: DataFrame, fills: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Replace nulls in each column by the named column of a one-row fill frame (0 if that is null)."""
    f = fills.select(*[F.coalesce(F.col(src), F.lit(0.0)).alias(f"_fill_{src}") for src in set(mapping.values())])
    joined = df.crossJoin(F.broadcast(f))
    cols = []
    for c in df.columns:
        if c in mapping:
            cols.append(F.coalesce(F.col(c), F.col(f"_fill_{mapping[c]}")).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def mask_low_support(df: DataFrame, columns, min_support: int) -> DataFrame:
    """Set the given columns to 0 for bidders with fewer than ``min_support`` bids."""
    low = F.col("bid_count") < F.lit(min_support)
    return df.select(
        *[
            F.when(low, F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


# ---- stand-alone family queries ----

def entity_cardinality(bids: DataFrame) -> DataFrame:
    return with_entity_counts(bids, bids.groupBy(KEY).agg(bid_count_agg()))


def assign_periods(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    return bids.select("bid_id", KEY, "time", period(F.col("time"), config.period_cuts).alias("period"))


def period_activity(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    return (
        with_period(bids, config)
        .where(F.col("period").isNotNull())
        .groupBy(KEY, "period")
        .agg(F.count(F.lit(1)).alias("bids"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        .withColumn("span", F.col("last_time") - F.col("first_time"))
    )


def active_time(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    return bids.groupBy(KEY).agg(*active_time_aggs(config)).select(KEY, "tottime")


def bid_density(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    raw = (
        bids.groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("bid_count"), *active_time_aggs(config))
        .withColumn("raw_density", density_raw(config))
    )
    fill = density_fill(raw, config)
    return raw.crossJoin(F.broadcast(fill)).select(
        KEY,
        F.when(F.col("raw_density") == F.lit(INF), F.col("density")).otherwise(F.col("raw_density")).alias(
            "bid_density"
        ),
    )


def bidder_gaps(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    return bidder_sequence(bids, config).select("bid_id", KEY, "time", "gap")


def _gap_table(seq: DataFrame, config: BidConfig, switching: bool, busy: DataFrame | None = None) -> DataFrame:
    aggs = seq.groupBy(KEY).agg(bid_count_agg(), *gap_aggs(), *fast_aggs(config), *switch_rate_aggs())
    cols = dict(GAP_QUANTILES)
    if switching:
        cols.update(SWITCH_QUANTILES)
    q = bidder_quantiles(gap_quantile_values(seq, switching), cols, config, busy)
    return aggs.join(q, KEY, "left")


GAP_FILLS = {c: c for c in GAP_STAT_COLUMNS}


def gap_stats_filled(seq: DataFrame, config: BidConfig = DEFAULT, switching: bool = False,
                     busy: DataFrame | None = None) -> DataFrame:
    table = written_once(seq.select(*SEQUENCE_COLUMNS), lambda kept: _gap_table(kept, config, switching, busy))
    fills = column_medians(table, GAP_STAT_COLUMNS, config)
    return fill_from(table, fills, GAP_FILLS)


def gap_stats(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    t = gap_stats_filled(bidder_sequence(bids, config), config, busy=busy_bidders(bids, config))
    return t.select(KEY, *GAP_STAT_COLUMNS)


def fast_bid_counts(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    return bidder_sequence(bids, config).groupBy(KEY).agg(*fast_aggs(config))


def fast_bidder_profile(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    """Which bidders bid fastest, and from how many IPs and devices."""
    t = gap_stats_filled(bidder_sequence(bids, config), config, busy=busy_bidders(bids, config))
    return with_entity_counts(bids, t).select(KEY, *ENTITY_COLUMNS, "bid_count", *GAP_STAT_COLUMNS, *FAST_COLUMNS)


def masked_gap_features(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    seq = bidder_sequence(bids, config)
    table = checkpointed(seq.groupBy(KEY).agg(F.count(F.lit(1)).alias("bid_count"), *gap_aggs(), *fast_aggs(config)))
    fills = column_medians(table, ["sd_time_diff"], config)
    table = fill_from(table, fills, {"sd_time_diff": "sd_time_diff"})
    masked = mask_low_support(table, ["sd_time_diff", *FAST_COLUMNS], config.min_support)
    return masked.select(KEY, "sd_time_diff", *FAST_COLUMNS)


def bidder_switch_flags(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    return bidder_sequence(bids, config).where(F.col("gap").isNotNull()).select(
        "bid_id", KEY, "gap", *SWITCH_RATE_COLUMNS
    )


def switch_rates(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    return bidder_sequence(bids, config).groupBy(KEY).agg(*switch_rate_aggs())


def masked_switch_rates(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    t = bidder_sequence(bids, config).groupBy(KEY).agg(F.count(F.lit(1)).alias("bid_count"), *switch_rate_aggs())
    return mask_low_support(t, SWITCH_RATE_COLUMNS, config.min_support).select(KEY, *SWITCH_RATE_COLUMNS)


def switch_latency(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    cols = {"med_time_diff": ("gap", 0.5), **SWITCH_QUANTILES}
    busy = busy_bidders(bids, config)

    def latencies(seq: DataFrame) -> DataFrame:
        q = bidder_quantiles(gap_quantile_values(seq, True), cols, config, busy)
        return seq.select(KEY).distinct().join(q, KEY, "left")

    table = written_once(bidder_sequence(bids, config).select(*SEQUENCE_COLUMNS), latencies)
    fills = column_medians(table, ["med_time_diff"], config)
    out = fill_from(table, fills, {c: "med_time_diff" for c in SWITCH_LATENCY_COLUMNS})
    return out.select(KEY, *SWITCH_LATENCY_COLUMNS)


def country_counts(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    listed = [F.count_if(F.col("country") == F.lit(c)).alias(f"n_{c}") for c in config.countries]
    other = F.count_if(~F.coalesce(F.col("country").isin(*config.countries), F.lit(False))).alias("n_other")
    return bids.groupBy(KEY).agg(*listed, other)


def country_fractions(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    return bids.groupBy(KEY).agg(*country_fraction_aggs(config))


def network(ip: Column, fields: int) -> Column:
    """The first ``fields`` dot-separated parts of an address (the whole text if it has fewer)."""
    return F.substring_index(ip, ".", fields)


def ip_prefix_counts(bids: DataFrame) -> DataFrame:
    """Per bidder: distinct IPs and the distinct /24 and /16 networks they fall in.

    A bot rotating through addresses of one provider shows many IPs but few
    networks; a human on several connections shows few of both.  Null IPs are
    skipped, so a bidder without any known IP gets zeros.  Each (bidder,
    address) pair is reduced first, so a very active bidder's repeats collapse
    map-side before the per-bidder counts.
    """
    pairs = bids.where(F.col("ip").isNotNull()).groupBy(KEY, "ip").agg(F.count(F.lit(1)).alias("_n"))
    counts = pairs.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("ips"),
        F.count_distinct(network(F.col("ip"), 3)).alias("networks_24"),
        F.count_distinct(network(F.col("ip"), 2)).alias("networks_16"),
    )
    everyone = bids.select(KEY).distinct()
    return everyone.join(counts, KEY, "left").fillna(0, ["ips", "networks_24", "networks_16"]).select(
        KEY, *[F.col(c).cast("long").alias(c) for c in ("ips", "networks_24", "networks_16")]
    )


def merchandise_mix(bids: DataFrame) -> DataFrame:
    """Per bidder: bids, merchandise categories bid on, the main one and its share of all bids.

    The main category has the most bids, ties going to the smaller name; it
    and its share are null for a bidder whose bids all lack a category.  One
    count per (bidder, category), missing category included, feeds a single
    per-bidder aggregate, so a very active bidder never sits in one task.
    """
    per = bids.groupBy(KEY, "merchandise").agg(F.count(F.lit(1)).alias("_n"))
    named = F.col("merchandise").isNotNull()
    top = F.min(F.when(named, F.struct((-F.col("_n")).alias("neg_n"), F.col("merchandise").alias("name"))))
    mix = per.groupBy(KEY).agg(
        F.sum("_n").alias("bid_count"), F.count_if(named).alias("categories"), top.alias("_top")
    )
    return mix.select(
        KEY, F.col("bid_count").cast("long").alias("bid_count"), F.col("categories").cast("long").alias("categories"),
        F.col("_top.name").alias("main_merchandise"),
        ((-F.col("_top.neg_n")).cast("double") / F.col("bid_count").cast("double")).alias("main_share"),
    )


def auction_concurrency(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    """Per bidder: the most distinct auctions it bid in within one hour of the log clock, and that hour.

    Bursty automated bidders spread over many auctions at once.  Hours are
    whole hours of the clock (tick count divided by the hour length); the
    earliest such hour wins a tie.  Pairs (bidder, hour, auction) are
    deduplicated before counting, so a hot bidder is spread by hour and
    auction rather than held in one task.
    """
    hour = F.expr(f"`time` div {int(config.hour_ticks)}")
    per_hour = (
        bids.select(KEY, hour.alias("hour"), "auction").distinct()
        .groupBy(KEY, "hour").agg(F.count(F.lit(1)).alias("_n"))
    )
    best = per_hour.groupBy(KEY).agg(
        F.min(F.struct((-F.col("_n")).alias("neg_n"), F.col("hour").alias("hour"))).alias("_b"),
        F.count(F.lit(1)).alias("active_hours"),
    )
    return best.select(
        KEY, (-F.col("_b.neg_n")).alias("max_auctions_per_hour"), F.col("_b.hour").alias("busiest_hour"),
        F.col("active_hours").cast("long").alias("active_hours"),
    )


def url_concentration(bids: DataFrame) -> DataFrame:
    """Per bidder: distinct referring urls and the share of its bids from the most common one.

    Scripts tend to reuse one referrer.  A missing url counts as a value of its
    own, as in the entity counts; the most common url is reported (null if it
    is the missing one), ties going to the smaller text with the missing
    value last.
    """
    per = bids.groupBy(KEY, "url").agg(F.count(F.lit(1)).alias("_n"))
    top = F.min(F.struct((-F.col("_n")).alias("neg_n"), F.col("url").isNull().alias("missing"),
                         F.col("url").alias("url")))
    mix = per.groupBy(KEY).agg(F.sum("_n").alias("bid_count"), F.count(F.lit(1)).alias("urls"), top.alias("_top"))
    return mix.select(
        KEY, F.col("bid_count").cast("long").alias("bid_count"), F.col("urls").cast("long").alias("urls"),
        F.col("_top.url").alias("top_url"),
        ((-F.col("_top.neg_n")).cast("double") / F.col("bid_count").cast("double")).alias("top_url_share"),
    )
