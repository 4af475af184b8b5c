"""Whole-table order without one task that holds all rows.

Rows are range-partitioned and sorted, each task's share is a block, and what comes before a block is summed up over
one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bidlens.session import stored


def in_order(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``rows`` with ``block``, which rises with the order, and ``place``, which rises within the block from 0.

    ``rows`` has no columns of these names.  They are written once: range bounds come from a sample, and a second evaluation could draw others.
    """
    at = F.monotonically_increasing_id()  # the upper bits number the task, the lower 33 the row in it
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", at)
    placed = placed.withColumn("block", F.shiftright("place", 33).cast("int")).withColumn("place", F.col("place").bitwiseAND((1 << 33) - 1))
    return stored(placed, "in-order")


def earlier_blocks(*keys: str) -> WindowSpec:
    """Over a table with one row per block (and key): all blocks before the row's."""
    return Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)


def numbered(rows: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``rows`` with their number in the given order, from 1."""
    placed = in_order(rows, order)
    blocks = placed.groupBy("block").agg(F.count("*").alias("n")).select("block", F.coalesce(F.sum("n").over(earlier_blocks()), F.lit(0)).alias("before"))
    return placed.join(F.broadcast(blocks), "block").select(*rows.columns, (F.col("before") + F.col("place") + 1).alias(name))


def running_sums(rows: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``columns`` replaced by their sums over all rows of the key up to and with the row's ``order``.

    ``order`` must not repeat within a key.  One key's rows may lie in many tasks.
    """
    placed = in_order(rows, [F.col(key), F.col(order)])
    blocks = placed.groupBy(key, "block").agg(*[F.sum(c).alias(c) for c in columns])
    before = blocks.select(key, "block", *[F.coalesce(F.sum(c).over(earlier_blocks(key)), F.lit(0)).alias(f"{c}_before") for c in columns])
    so_far = Window.partitionBy(key, "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    inside = placed.select(*[c for c in rows.columns if c not in columns], "block", *[F.sum(c).over(so_far).alias(c) for c in columns])
    summed = inside.join(F.broadcast(before), [key, "block"])  # a row per key and task
    return summed.select(*[(F.col(c) + F.col(f"{c}_before")).alias(c) if c in columns else F.col(c) for c in rows.columns])
