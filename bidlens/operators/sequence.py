"""Previous-row lookup along a key's order, split so hot keys spread out.

The plain plan, ``lag(...) over (partition by key order by time)``, puts every
row of a key into one window partition and so one task.  That is fine for a
key with a bounded number of rows, and it is what most keys get here.  Keys
with more than ``max_rows`` rows -- a very active bidder, a hot auction -- are
found with one cheap count and cut into time buckets of about ``max_rows``
rows each:

1. ``groupBy(key, bucket)`` keeps each hot bucket's last row (a ``max`` over a
   struct of the order columns and values);
2. a window over that small table hands each bucket the last row of the
   previous non-empty bucket of the same key;
3. that carried row is unioned into the bucket and sorts first, so ``lag``
   over ``(key, bucket)`` sees the true previous row even across buckets.

A bucket that still holds more than twice ``max_rows`` rows (a burst inside
a busy key) is cut again into finer time ranges.  The result is exact
whatever the bucket widths; they only bound the rows one window partition
holds.  Rows sharing one time stay in one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.session import checkpoint_folder

_BUCKET = "_seq_bucket"
_SUB = "_seq_sub"
_CARRIED = "_seq_carried"
_LAST = "_seq_last"
# Hot keys are joined to the rows by broadcast up to this many keys.
BROADCAST_KEYS = 100_000


def hot_key_spans(df: DataFrame, keys: Sequence[str], time: str, max_rows: int) -> DataFrame:
    """Keys with more than ``max_rows`` rows, with the bucket width that gives about that many per bucket."""
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(time).alias("_t0"), F.max(time).alias("_t1")
    ).where(F.col("_n") > F.lit(max_rows))
    width = F.greatest(
        F.lit(1).cast("long"),
        F.ceil((F.col("_t1") - F.col("_t0") + F.lit(1)).cast("double") * F.lit(float(max_rows)) / F.col("_n")).cast("long"),
    )
    return stats.select(*keys, "_t0", width.alias("_w"))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    max_rows: int = 1_000_000,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each order and value column: that column on the key's previous row.

    ``order`` must be a unique, non-null ordering within a key and start with
    the integer time column.  The first row of each key gets nulls.
    """
    keys, order, values = list(keys), list(order), list(values)
    time = order[0]
    carried_cols = order + [v for v in values if v not in order]
    # At most rows / max_rows keys: written once, so counting and joining it
    # do not each aggregate the whole input again.
    checkpoint_folder(df.sparkSession)
    hot = hot_key_spans(df, keys, time, max_rows).checkpoint(eager=True)
    n_hot = hot.count()
    if n_hot == 0:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in carried_cols])

    hot = hot.withColumn("_seq_hot", F.lit(True))
    side = F.broadcast(hot) if n_hot <= BROADCAST_KEYS else hot
    rows = df.join(side, keys, "left").withColumn(
        _BUCKET,
        F.when(F.col("_seq_hot"), F.expr(f"(`{time}` - _t0) div _w")).otherwise(F.lit(0).cast("long")),
    )
    rows = _split_overfull(rows, keys, time, max_rows).drop("_t0", "_w")

    parts = [_BUCKET, _SUB]
    last = rows.where(F.col("_seq_hot")).groupBy(*keys, *parts).agg(F.max(F.struct(*carried_cols)).alias(_LAST))
    by_bucket = Window.partitionBy(*keys).orderBy(*parts)
    carried = (
        last.select(*keys, *parts, F.lag(_LAST).over(by_bucket).alias(_LAST))
        .where(F.col(_LAST).isNotNull())
        .select(*keys, *parts, *[F.col(_LAST)[c].alias(c) for c in carried_cols], F.lit(True).alias(_CARRIED))
    )
    stacked = rows.drop("_seq_hot").withColumn(_CARRIED, F.lit(False)).unionByName(carried, allowMissingColumns=True)
    within = Window.partitionBy(*keys, *parts).orderBy(*order)
    out = stacked.select("*", *[F.lag(c).over(within).alias(prefix + c) for c in carried_cols])
    return out.where(~F.col(_CARRIED)).drop(*parts, _CARRIED)


def _split_overfull(rows: DataFrame, keys: list[str], time: str, max_rows: int, levels: int = 4) -> DataFrame:
    """Add ``_SUB``, a finer time range inside buckets holding over twice ``max_rows`` rows.

    Equal-width buckets assume a busy key's rows spread evenly over its time
    span; a burst packs many of them into one bucket.  Such buckets, found
    with one count per (key, bucket, range) of the busy keys' rows, are cut at
    the width that spreads their own first-to-last time span over about
    ``max_rows`` rows per piece, and this repeats for a few levels while any
    piece is still overfull.  A piece is named by its first possible time, so
    within a bucket the names follow time order at every level and ordering
    by (bucket, piece) keeps the key's order.  Rows sharing one time always
    stay together.
    """
    rows = rows.withColumn(_SUB, F.lit(0).cast("long"))
    checkpoint_folder(rows.sparkSession)
    for _ in range(levels):
        over = (
            rows.where(F.col("_seq_hot")).groupBy(*keys, _BUCKET, _SUB)
            .agg(F.count(F.lit(1)).alias("_c"), F.min(time).alias("_lo"), F.max(time).alias("_hi"))
            .where((F.col("_c") > F.lit(2 * max_rows)) & (F.col("_hi") > F.col("_lo")))
        )
        width = F.ceil((F.col("_hi") - F.col("_lo") + F.lit(1)).cast("double") * F.lit(float(max_rows)) / F.col("_c"))
        fine = over.select(*keys, _BUCKET, _SUB, "_lo", F.greatest(F.lit(1).cast("long"), width.cast("long"))
                           .alias("_ws")).checkpoint(eager=True)
        n_fine = fine.count()
        if n_fine == 0:
            break
        side = F.broadcast(fine) if n_fine <= BROADCAST_KEYS else fine
        piece = F.expr(f"_lo + ((`{time}` - _lo) div _ws) * _ws")
        rows = rows.join(side, [*keys, _BUCKET, _SUB], "left").withColumn(
            _SUB, F.when(F.col("_ws").isNotNull(), piece).otherwise(F.col(_SUB))
        ).drop("_lo", "_ws")
    return rows
