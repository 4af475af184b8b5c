"""Constants of the bid-log feature jobs, collected in one frozen object.

Every threshold the feature, auction and model jobs use is a field here, so a
caller can change one without editing code.  Times are integer clock ticks of
the bid log; thresholds are written as integers because a float literal such as
9.68e15 cannot tell two neighbouring ticks apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Ticks in one second of the log clock, as used for the closing buffer.
TICKS_PER_SECOND = 52_631_366
# The "second" used for the fast-bid bands (a slightly different constant).
GAP_UNIT = 53_031_366


@dataclass(frozen=True)
class BidConfig:
    # Period boundaries; a bid exactly on a cut belongs to no period.
    period_cuts: tuple[int, ...] = (9_680_000_000_000_000, 9_740_000_000_000_000)
    # One unit of the fast-bid and fast-response bands (4 and 8 units).
    gap_unit: int = GAP_UNIT
    # Consecutive bids at least this far apart are not a switching pair.
    max_switch_gap: int = 50_000_000_000_000
    # Bidders with fewer bids get the masked columns set to 0.
    min_support: int = 10
    # Columns the low-support mask zeroes (the script's positions 14-17).
    masked_columns: tuple[str, ...] = ("sd_time_diff", "n_zero_bid", "n_four_bid", "n_eight_bid")
    # Three hours of the log clock, subtracted from each close window's end.
    close_buffer: int = TICKS_PER_SECOND * 3600 * 3
    # An auction needs strictly more bids than this to count as closed.
    min_auction_bids: int = 500
    # Open close windows (lower, upper) before the buffer; None is unbounded.
    close_windows: tuple[tuple[int | None, int], ...] = (
        (None, 9_650_000_000_000_000),
        (9_690_000_000_000_000, 9_710_000_000_000_000),
        (9_750_000_000_000_000, 9_770_000_000_000_000),
    )
    # Countries of cfrac1..cfrac5, in that order.
    countries: tuple[str, ...] = ("ng", "tr", "us", "id", "in")
    # One hour of the log clock, the unit of the hourly volume report.
    hour_ticks: int = TICKS_PER_SECOND * 3600
    # Most rows one key's sequence window may hold; busier bidders and
    # auctions are cut into time buckets of about this many rows.
    sequence_partition_rows: int = 1_000_000
    # Range partitions for exact quantiles; None means spark.sql.shuffle.partitions.
    quantile_partitions: int | None = None
    # Groups with more values than this get ranked across tasks instead of
    # being sorted into one array in one task.
    quantile_hot_group: int = 1_000_000
    # Score given to test bidders without any bid.
    default_score: float = 0.0
    forest: "ForestConfig" = field(default_factory=lambda: ForestConfig())

    def with_(self, **changes) -> "BidConfig":
        return replace(self, **changes)

    @property
    def close_intervals(self) -> tuple[tuple[int | None, int], ...]:
        """Close windows with the buffer taken off each upper end."""
        return tuple((lo, hi - self.close_buffer) for lo, hi in self.close_windows)


@dataclass(frozen=True)
class ForestConfig:
    num_trees: int = 5000
    mtry: int = 6
    first_mtry: int = 3
    sweep_mtry: tuple[int, ...] = tuple(range(2, 12))
    seed: int = 1
    # MLlib refuses depths above 30; deep trees make leaf shares equal vote shares.
    max_depth: int = 30
    max_bins: int = 256
    # Most labelled bidders that every task may hold at once (37 numbers each) to grow trees
    # with known samples; with more, MLlib grows those trees from the distributed rows.
    matrix_rows: int = 500_000
    # Such MLlib fits at the same time, from driver threads.
    parallelism: int = 8


DEFAULT = BidConfig()
