"""Exact grouped quantiles that never hold one large group in one task.

``percentile``/``median`` merge every distinct value of a group into one
buffer, so one very active bidder would sit in a single task's memory.  Groups
are therefore split by size: groups with at most ``hot_threshold`` values are
collected into one sorted array each (so no array outgrows that bound, and
partial lists combine map-side), and the few larger groups -- found with a
cheap count, and only when there are any -- are ranked instead:

1. range-partition the rows by (group, value, tie-breaker) into P partitions
   and sort each; a hot group spans several partitions, and a unique
   tie-breaker lets even a run of equal values split;
2. ``monotonically_increasing_id`` then numbers rows in sorted order inside
   each partition, its upper bits being the partition index;
3. a small aggregate per (partition, group) gives each block's size and first
   id, and a window over those blocks gives every block its offset within the
   group and the group size n;
4. each requested probability p names ranks floor/ceil of 1 + (n - 1) p
   (linear interpolation, R type 7 and Spark's ``percentile``); the blocks
   turn ranks into row ids, and a join on id fetches those values.

The numbered rows are checkpointed before they are read twice, so both reads
see the same ids even if a sample or a task is evaluated again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.operators.sequence import BROADCAST_KEYS
from bidlens.session import checkpoint_folder


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _probs_expr(metric: str | None, probs) -> Column:
    if isinstance(probs, Mapping):
        expr = None
        for name, ps in probs.items():
            arr = F.array(*[F.lit(float(p)) for p in ps])
            expr = F.when(F.col(metric) == F.lit(name), arr) if expr is None else expr.when(
                F.col(metric) == F.lit(name), arr
            )
        return expr
    return F.array(*[F.lit(float(p)) for p in probs])


def ranked_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tiebreak: Sequence[str],
    probs,
    metric: str | None = None,
    partitions: int | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Exact quantiles of ``value`` per group by global ranking, ignoring nulls.

    ``keys`` are the group columns (may be empty for one global group);
    ``metric``, if given, must be one of ``keys`` and ``probs`` is then a
    mapping from metric value to its probabilities, else a list for all.
    ``tiebreak`` columns must make (keys, value, tiebreak) unique.
    ``few_groups`` says that the wanted ranks of all groups fit a broadcast.
    Returns keys + ``p`` + ``quantile`` (double), one row per group and p.
    """
    keys = list(keys)
    gkeys = keys if keys else ["_q_all"]
    base = df if keys else df.withColumn("_q_all", F.lit(0))
    rows = base.where(F.col(value).isNotNull()).select(*gkeys, value, *tiebreak)
    n_parts = _partitions(df, partitions)
    ranked = (
        rows.repartitionByRange(n_parts, *gkeys, value, *tiebreak)
        .sortWithinPartitions(*gkeys, value, *tiebreak)
        .withColumn("_q_rid", F.monotonically_increasing_id())
    )
    # Row ids must be the same in both reads below; range bounds come from a
    # sample of rows whose arrival order can differ between evaluations, so
    # the numbered rows are written once to the checkpoint folder.
    checkpoint_folder(df.sparkSession)
    ranked = ranked.checkpoint(eager=True)
    blocks = ranked.groupBy(F.shiftright("_q_rid", 33).alias("_q_pid"), *gkeys).agg(
        F.count(F.lit(1)).alias("_q_m"), F.min("_q_rid").alias("_q_rid0")
    )
    before = Window.partitionBy(*gkeys).orderBy("_q_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*gkeys)
    blocks = blocks.select(
        "*",
        F.coalesce(F.sum("_q_m").over(before), F.lit(0)).alias("_q_off"),
        F.sum("_q_m").over(whole).alias("_q_n"),
    )
    pos = F.lit(1.0) + (F.col("_q_n") - F.lit(1)).cast("double") * F.col("p")
    wanted = (
        blocks.select("*", F.explode(_probs_expr(metric, probs)).alias("p"))
        .select("*", F.floor(pos).cast("long").alias("_q_lo"), F.ceil(pos).cast("long").alias("_q_hi"),
                (pos - F.floor(pos)).alias("_q_frac"))
        .select(
            *gkeys, "p", "_q_frac", "_q_off", "_q_m", "_q_rid0",
            F.explode(F.array(
                F.struct(F.lit("lo").alias("side"), F.col("_q_lo").alias("rank")),
                F.struct(F.lit("hi").alias("side"), F.col("_q_hi").alias("rank")),
            )).alias("_q_t"),
        )
        .where((F.col("_q_t.rank") > F.col("_q_off")) & (F.col("_q_t.rank") <= F.col("_q_off") + F.col("_q_m")))
        .select(
            *gkeys, "p", "_q_frac",
            F.col("_q_t.side").alias("_q_side"),
            (F.col("_q_rid0") + F.col("_q_t.rank") - F.col("_q_off") - F.lit(1)).alias("_q_rid"),
        )
    )
    wanted = F.broadcast(wanted) if few_groups else wanted
    picked = wanted.join(ranked.select("_q_rid", F.col(value).alias("_q_v")), "_q_rid")
    lo = F.max(F.when(F.col("_q_side") == "lo", F.col("_q_v").cast("double")))
    hi = F.max(F.when(F.col("_q_side") == "hi", F.col("_q_v").cast("double")))
    out = picked.groupBy(*gkeys, "p").agg(lo.alias("_lo"), hi.alias("_hi"), F.max("_q_frac").alias("_f"))
    quantile = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(
        F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_f")
    )
    out = out.select(*gkeys, "p", quantile.alias("quantile"))
    return out if keys else out.drop("_q_all")


def wide_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tiebreak: Sequence[str],
    names: Mapping[str, float],
    partitions: int | None = None,
    hot_threshold: int | None = None,
) -> DataFrame:
    """One row per group with one column per named probability."""
    long = grouped_quantiles(df, keys, value, tiebreak, sorted(set(names.values())), partitions=partitions,
                             hot_threshold=hot_threshold)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("quantile"))).alias(n) for n, p in names.items()]
    if keys:
        return long.groupBy(*keys).agg(*aggs)
    return long.agg(*aggs)


def metric_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    metric: str,
    value: str,
    tiebreak: Sequence[str],
    columns: Mapping[str, tuple[str, float]],
    partitions: int | None = None,
    hot_threshold: int | None = None,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Quantiles of several metrics stacked in one long table, in one pass.

    ``columns`` maps an output column to (metric value, p).  Returns one row
    per group of ``keys`` that has at least one value, with those columns.
    """
    probs: dict[str, list[float]] = {}
    for m, p in columns.values():
        probs.setdefault(m, [])
        if float(p) not in probs[m]:
            probs[m].append(float(p))
    long = grouped_quantiles(df, list(keys) + [metric], value, tiebreak, probs, metric=metric,
                             partitions=partitions, hot_threshold=hot_threshold, hot_keys=hot_keys)
    aggs = [
        F.max(F.when((F.col(metric) == F.lit(m)) & (F.col("p") == F.lit(float(p))), F.col("quantile"))).alias(n)
        for n, (m, p) in columns.items()
    ]
    if keys:
        return long.groupBy(*keys).agg(*aggs)
    return long.agg(*aggs)


# Values per group above which a group is ranked instead of aggregated.
HOT_GROUP_VALUES = 1_000_000


def aggregated_quantiles(df, keys, value, probs, metric=None) -> DataFrame:
    """Exact quantiles per group from the group's sorted values (linear interpolation).

    Meant for groups of at most the hot-group size: each group's values are
    collected into one array (partial lists combine map-side), sorted once,
    and every requested probability reads its two neighbouring ranks.  The
    interpolation is the one Spark's ``percentile`` uses, so results agree
    with it bit for bit; sorting one array is cheaper than its value-count map.
    """
    gkeys = list(keys) if keys else ["_q_all"]
    base = df if keys else df.withColumn("_q_all", F.lit(0))
    values = F.array_sort(F.collect_list(F.col(value).cast("double")))
    agg = base.where(F.col(value).isNotNull()).groupBy(*gkeys).agg(values.alias("_q_vals"))
    pos = (F.size("_q_vals") - F.lit(1)).cast("double") * F.col("p")
    lower, higher = F.floor(pos), F.ceil(pos)
    lo = F.element_at("_q_vals", (lower + F.lit(1)).cast("int"))
    hi = F.element_at("_q_vals", (higher + F.lit(1)).cast("int"))
    quantile = F.when(lo == hi, lo).otherwise((higher - pos) * lo + (pos - lower) * hi)
    out = agg.select(*gkeys, "_q_vals", F.explode(_probs_expr(metric, probs)).alias("p")).select(
        *gkeys, "p", quantile.alias("quantile")
    )
    return out if keys else out.drop("_q_all")


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tiebreak: Sequence[str],
    probs,
    metric: str | None = None,
    partitions: int | None = None,
    hot_threshold: int | None = None,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group, ignoring nulls.

    ``keys`` are the group columns (may be empty for one global group);
    ``metric``, if given, must be one of ``keys`` and ``probs`` is then a
    mapping from metric value to its probabilities, else a list for all.
    ``tiebreak`` columns must make (keys, value, tiebreak) unique.
    Returns keys + ``p`` + ``quantile`` (double), one row per group and p.
    ``hot_keys`` may name, by some of the key columns, a superset of the
    groups larger than the threshold when that is cheaper to find than by
    counting the values (for example bidders with many bids).
    """
    limit = HOT_GROUP_VALUES if hot_threshold is None else int(hot_threshold)
    gkeys = list(keys) if keys else ["_q_all"]
    base = df if keys else df.withColumn("_q_all", F.lit(0))
    rows = base.where(F.col(value).isNotNull())
    if hot_keys is None:
        hot = rows.groupBy(*gkeys).agg(F.count(F.lit(1)).alias("_q_n")).where(F.col("_q_n") > limit).select(*gkeys)
    else:
        hot = hot_keys
    on = [c for c in hot.columns if c in gkeys]
    # the hot groups are few (values / limit at most); written once, they are
    # not recomputed from the whole input for the check and both joins
    checkpoint_folder(df.sparkSession)
    hot = hot.checkpoint(eager=True)
    n_hot = hot.count()
    if n_hot == 0:
        return aggregated_quantiles(df, keys, value, probs, metric)
    # a checkpoint has no size estimate, so without the hint both joins would
    # sort all values of a hot group in one task
    few = n_hot <= BROADCAST_KEYS
    hot = F.broadcast(hot) if few else hot
    cold_rows = rows.join(hot, on, "left_anti")
    hot_rows = rows.join(hot, on, "left_semi")
    cold = aggregated_quantiles(cold_rows, gkeys, value, probs, metric)
    ranked = ranked_quantiles(hot_rows, gkeys, value, tiebreak, probs, metric=metric, partitions=partitions, few_groups=few)
    out = cold.unionByName(ranked)
    return out if keys else out.drop("_q_all")
