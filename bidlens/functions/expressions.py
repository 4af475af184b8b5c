"""Reusable column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.config import BidConfig

INF = float("inf")


def period(time: Column, cuts: Sequence[int]) -> Column:
    """Observation period 1..len(cuts)+1; null for a time exactly on a cut.

    The cuts are exclusive on both sides, so ``between`` (inclusive) is not used.
    """
    cuts = list(cuts)
    expr = F.when(time < F.lit(cuts[0]), F.lit(1))
    for i in range(1, len(cuts)):
        expr = expr.when((time > F.lit(cuts[i - 1])) & (time < F.lit(cuts[i])), F.lit(i + 1))
    expr = expr.when(time > F.lit(cuts[-1]), F.lit(len(cuts) + 1))
    return expr.cast("int")


def in_close_window(max_time: Column, config: BidConfig) -> Column:
    """True when a time lies in one of the open close intervals."""
    cond = None
    for lo, hi in config.close_intervals:
        part = max_time < F.lit(hi)
        if lo is not None:
            part = (max_time > F.lit(lo)) & part
        cond = part if cond is None else (cond | part)
    return cond


def close_window_index(max_time: Column, config: BidConfig) -> Column:
    """1-based number of the close interval holding a time, null if none."""
    expr = None
    for i, (lo, hi) in enumerate(config.close_intervals, start=1):
        part = max_time < F.lit(hi)
        if lo is not None:
            part = (max_time > F.lit(lo)) & part
        expr = F.when(part, F.lit(i)) if expr is None else expr.when(part, F.lit(i))
    return expr.cast("int")


def changed(current: Column, previous: Column) -> Column:
    """1 when the value differs from the previous one, 0 when equal, null if either is null."""
    return (current != previous).cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, +infinity for a positive numerator over 0 (ANSI-safe)."""
    return F.when(den == 0, F.when(num > 0, F.lit(INF)).otherwise(F.lit(None))).otherwise(
        num.cast("double") / den.cast("double")
    )


def is_infinite(col: Column) -> Column:
    return F.abs(col) == F.lit(INF)


def int_div(col: str, n: int) -> Column:
    """Exact integer division of a long column (no trip through doubles)."""
    return F.expr(f"`{col}` div {int(n)}")
