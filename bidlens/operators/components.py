"""Connected components of a graph too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) except roots; a root is its component's smallest node.

    Large-star and small-star steps take turns: every neighbour larger than a node is tied to
    the smallest neighbour, then every smaller one is.  Each turn halves chains, hubs are
    aggregated before they are joined, and a checkpoint after each turn cuts the lineage.
    Joins merge sorted rows: turn after turn, broadcast tables would pile up in the driver's memory.
    """
    pairs = checkpointed(_tidy(edges.selectExpr("greatest(a, b) high", "least(a, b) low")))
    seen = _print(pairs)
    while True:
        both = pairs.selectExpr("high node", "low near").union(pairs.selectExpr("low node", "high near"))
        least = both.groupBy("node").agg(F.min("near").alias("nearest")).selectExpr("node", "least(node, nearest) nearest")
        large = both.where("near > node").join(least.hint("merge"), "node").selectExpr("near high", "nearest low")
        smallest = large.groupBy("high").agg(F.min("low").alias("nearest"))
        tied = large.join(smallest.hint("merge"), "high")
        small = tied.selectExpr("low high", "nearest low").union(smallest.selectExpr("high", "nearest low"))
        pairs = checkpointed(_tidy(small))
        now = _print(pairs)
        if now == seen:
            return pairs.selectExpr("high node", "low root")
        seen = now


def _tidy(pairs: DataFrame) -> DataFrame:
    return pairs.where("high > low").distinct()


def _print(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
