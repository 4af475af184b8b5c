"""The 37-column bidder feature table.

Plan, per bidder of the log (training and test bidders together):

* one bucketed window pass over (bidder, time) gives gaps and change flags,
  and a single ``groupBy`` computes counts, active time, gap statistics,
  fast-bid bands, switching rates and country fractions;
* one bucketed window pass over (auction, time) gives response delays,
  aggregated per bidder;
* one exact-quantile pass ranks gaps, switch gaps and delays together;
* closed auctions and their winners come from one ``groupBy(auction)``;
* the four per-bidder tables are joined on bidder_id, the unfilled table is
  checkpointed, one row of exact medians is computed over it and broadcast,
  and the fills and the low-support mask are applied.

Every fill median is taken over all bidders before the mask.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.config import DEFAULT, BidConfig
from bidlens.functions.expressions import INF
from bidlens.operators import auctions as A
from bidlens.operators import bidders as B
from bidlens.session import checkpointed

KEY = B.KEY

FEATURE_COLUMNS = [
    "ip_count", "dev_count", "auc_count", "cou_count", "url_count", "bid_count",
    "tottime", "bid_density",
    "max_time_diff", "q3_time_diff", "q1_time_diff", "med_time_diff", "sd_time_diff",
    "n_zero_bid", "n_four_bid", "n_eight_bid",
    "sw_auc", "sw_dev", "sw_country", "sw_ip",
    "med_sw_auc", "med_sw_dev", "med_sw_country", "med_sw_ip",
    "win_count", "win_density_bids",
    "min_time_diff_auc", "med_time_diff_auc", "var_time_diff_auc",
    "n_zero_bid_auc", "n_four_bid_auc", "n_eight_bid_auc",
    "cfrac1", "cfrac2", "cfrac3", "cfrac4", "cfrac5",
]
LONG_FEATURES = {
    "ip_count", "dev_count", "auc_count", "cou_count", "url_count", "bid_count", "tottime",
    "n_zero_bid", "n_four_bid", "n_eight_bid", "win_count", "n_zero_bid_auc", "n_four_bid_auc", "n_eight_bid_auc",
}
# Fill sources: feature -> column of the one-row medians frame.
FILL_COLUMNS = {
    **{c: c for c in B.GAP_STAT_COLUMNS},
    **{c: "med_time_diff" for c in B.SWITCH_LATENCY_COLUMNS},
    **{c: c for c in A.RESPONSE_STAT_COLUMNS},
}
MEDIAN_COLUMNS = B.GAP_STAT_COLUMNS + A.RESPONSE_STAT_COLUMNS


def raw_bidder_table(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    """Per bidder: every feature before fills and mask, plus ``in_period`` and ``raw_density``."""
    return _raw_and_sequences(bids, config, persist=False)[0]


def _raw_and_sequences(bids: DataFrame, config: BidConfig, persist: bool, auction_bids: DataFrame | None = None,
                       keep: DataFrame | None = None) -> tuple[DataFrame, list[DataFrame]]:
    """The unfilled table and the sequences worth unpersisting after it is written.

    ``auction_bids`` (default ``bids``) are the bids the auction-side features
    read; ``keep`` limits the response delays to the bidders it names.  Both
    serve the incremental refresh, where ``bids`` holds the bids of a few
    bidders and ``auction_bids`` every bid of the auctions they bid in.
    """
    auction_bids = bids if auction_bids is None else auction_bids
    seq = B.bidder_sequence(bids, config).select(*B.SEQUENCE_COLUMNS)
    aseq = A.auction_sequence(auction_bids, config)
    if keep is not None:
        aseq = aseq.join(keep, KEY, "left_semi")
    if persist:
        seq, aseq = seq.persist(StorageLevel.MEMORY_AND_DISK), aseq.persist(StorageLevel.MEMORY_AND_DISK)
    own = B.with_entity_counts(bids, seq.groupBy(KEY).agg(
        B.bid_count_agg(), *B.active_time_aggs(config), *B.gap_aggs(), *B.fast_aggs(config),
        *B.switch_rate_aggs(), *B.country_fraction_aggs(config),
    ))
    resp = aseq.groupBy(KEY).agg(*A.response_aggs(config))
    values = B.gap_quantile_values(seq, switching=True).unionByName(A.delay_quantile_values(aseq))
    quant = B.bidder_quantiles(values, {**B.GAP_QUANTILES, **B.SWITCH_QUANTILES, **A.DELAY_QUANTILES}, config,
                               busy=B.busy_bidders(bids, config))
    won = A.wins(auction_bids, config)
    table = (
        own.join(resp, KEY, "left")
        .join(quant, KEY, "left")
        .join(won, KEY, "left")
        .withColumn("raw_density", B.density_raw(config))
    )
    return table, ([seq, aseq] if persist else [])


def fill_values_row(raw: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    """One row: density, the gap and response medians, and med_sw (= the med_time_diff median)."""
    medians = B.column_medians(raw, MEDIAN_COLUMNS, config)
    density = B.density_fill(raw, config)
    row = medians.crossJoin(density)
    return row.select(
        "density", *B.GAP_STAT_COLUMNS, F.col("med_time_diff").alias("med_sw"), *A.RESPONSE_STAT_COLUMNS
    ).select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in
               ["density", *B.GAP_STAT_COLUMNS, "med_sw", *A.RESPONSE_STAT_COLUMNS]])


def finish_features(raw: DataFrame, fills: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    """Apply the fills, zero-fills and the low-support mask; order and type the columns."""
    f = F.broadcast(fills.select(*[F.col(c).alias(f"_f_{c}") for c in fills.columns]))
    t = raw.crossJoin(f)
    src = {c: ("med_sw" if s == "med_time_diff" and c.startswith("med_sw") else s) for c, s in FILL_COLUMNS.items()}
    cols = []
    for c in FEATURE_COLUMNS:
        if c == "win_density_bids":
            e = F.coalesce(F.col("win_count"), F.lit(0)).cast("double") / F.col("bid_count").cast("double")
        elif c == "bid_density":
            e = F.when(F.col("raw_density") == F.lit(INF), F.col("_f_density")).otherwise(F.col("raw_density"))
        elif c in src:
            e = F.coalesce(F.col(c), F.col(f"_f_{src[c]}"))
        elif c in LONG_FEATURES:
            e = F.coalesce(F.col(c), F.lit(0))
        else:
            e = F.coalesce(F.col(c), F.lit(0.0))
        e = e.cast("long" if c in LONG_FEATURES else "double")
        cols.append(e.alias(c))
    filled = t.select(KEY, *cols)
    return B.mask_low_support(filled, list(config.masked_columns), config.min_support)


def _materialised_raw(bids: DataFrame, config: BidConfig) -> DataFrame:
    """The unfilled per-bidder table, checkpointed; the two sequences are
    kept (memory, then disk) only while it is built, since both the
    aggregates and the quantile ranking read them."""
    raw, kept = _raw_and_sequences(bids, config, persist=True)
    out = checkpointed(raw)
    for df in kept:
        df.unpersist()
    return out


def affected_bidders(bids: DataFrame, new_bids: DataFrame) -> DataFrame:
    """Bidders whose unfilled row may change when ``new_bids`` join the log.

    A bidder's own features read only its own bids, but its response delays
    and wins also read every bid of the auctions it bid in.  So the rows to
    recompute are those of every bidder in an auction that received a new
    bid, which includes the new bids' own bidders.  ``bids`` is the whole log,
    ``new_bids`` included.
    """
    auctions = new_bids.select("auction").distinct()
    return bids.join(auctions, "auction", "left_semi").select(KEY).distinct()


def refreshed_raw(previous: DataFrame | None, bids: DataFrame, new_bids: DataFrame,
                  config: BidConfig = DEFAULT) -> tuple[DataFrame, list[DataFrame]]:
    """The unfilled table after ``new_bids`` arrive, recomputing only the rows they can change.

    ``previous`` is the unfilled table before them (None to build it from
    ``bids``).  Returns the new table and the frames to unpersist once it is
    written.  Recomputed rows read the whole log of the affected bidders and
    of the auctions they bid in, so late bids land exactly where they belong.
    """
    if previous is None:
        return _raw_and_sequences(bids, config, persist=True)
    changed = checkpointed(affected_bidders(bids, new_bids))
    own = bids.join(changed, KEY, "left_semi")
    shared = bids.join(own.select("auction").distinct(), "auction", "left_semi")
    fresh, kept = _raw_and_sequences(own, config, persist=True, auction_bids=shared, keep=changed)
    return previous.join(changed, KEY, "left_anti").unionByName(fresh), kept


def bidder_features(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    """The feature table: bidder_id and the 37 features, one row per bidder of ``bids``."""
    raw = _materialised_raw(bids, config)
    return finish_features(raw, fill_values_row(raw, config), config)


def fill_values(bids: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    return fill_values_row(_materialised_raw(bids, config), config)


def write_features(features: DataFrame, path: str, csv_path: str | None = None) -> None:
    """Write the feature table as Parquet (and optionally header CSV), replacing any earlier output."""
    features.write.mode("overwrite").parquet(path)
    if csv_path:
        written = features.sparkSession.read.parquet(path)
        written.write.mode("overwrite").option("header", True).csv(csv_path)


def feature_table_checks(bids: DataFrame, features: DataFrame, config: BidConfig = DEFAULT) -> DataFrame:
    """One row of validation counts over a built feature table."""
    bidders = bids.agg(F.count_distinct(KEY).alias("bidders"))
    null_cells = sum((F.col(c).isNull().cast("long") for c in FEATURE_COLUMNS), F.lit(0))
    bad = [c for c in FEATURE_COLUMNS if c not in LONG_FEATURES]
    inf_cells = sum(
        ((F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(INF))).cast("long") for c in bad), F.lit(0)
    )
    stats = features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(null_cells), F.lit(0)).cast("long").alias("null_cells"),
        F.coalesce(F.sum(F.coalesce(inf_cells, F.lit(0))), F.lit(0)).cast("long").alias("infinite_cells"),
        F.count_if(F.col("bid_count") < F.lit(config.min_support)).alias("masked"),
        F.count_if(F.col("tottime") == 0).alias("no_active_time"),
        F.count_if(F.col("win_count") == 0).alias("no_wins"),
    )
    return bidders.crossJoin(stats).select(
        "bidders", "rows", "null_cells", "infinite_cells", "masked", "no_active_time", "no_wins"
    )


class FeatureTableError(ValueError):
    pass


def assert_feature_table(checks: DataFrame) -> None:
    """Fail when rows differ from bidders or any cell is null or infinite."""
    r = checks.first()
    if r.rows != r.bidders or r.null_cells or r.infinite_cells:
        raise FeatureTableError(
            f"feature table invalid: rows={r.rows} bidders={r.bidders} "
            f"null_cells={r.null_cells} infinite_cells={r.infinite_cells}"
        )
