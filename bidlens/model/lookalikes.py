"""Unlabelled bidders that behave like known bots."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.model.drift import feature_values
from bidlens.model.sets import KEY
from bidlens.operators.ranks import running_sums
from bidlens.session import stored

# Known bots compared with all candidates in one pass.
BLOCK_BOTS = 2_000


def feature_places(features: DataFrame) -> DataFrame:
    """(bidder_id, places): for each feature the number of bidders whose value is at most the bidder's own."""
    values = stored(feature_values(features), "feature-values")
    counts = values.groupBy("feature", "value").agg(F.count("*").alias("up_to"))
    placed = values.join(running_sums(counts, "feature", "value", ["up_to"]), ["feature", "value"])
    own = F.array_sort(F.collect_list(F.struct("feature", "up_to")))
    return placed.groupBy(KEY).agg(F.transform(own, lambda p: p["up_to"]).alias("places"))


def lookalikes(features: DataFrame, train: DataFrame, k: int = 10) -> DataFrame:
    """(bot, rank, bidder_id, distance): the k nearest bidders outside the roster for each bot in it.

    The distance of two bidders is the sum over all features of how far apart their places are.
    """
    places = stored(feature_places(features), "places")
    bots = places.join(train.where("outcome = 1").select(KEY).distinct(), KEY, "left_semi").orderBy(KEY)
    candidates = places.join(train.select(KEY).distinct(), KEY, "left_anti")
    order = Window.partitionBy("bot").orderBy("distance", KEY)
    schema, found = "bot string, bidder_id string, distance long", []
    bots = bots.toArrow()  # labelled by hand, so few beside the bidders
    for at in range(0, bots.num_rows, BLOCK_BOTS):
        block = bots.slice(at, BLOCK_BOTS)
        names, own = block[KEY].to_pylist(), np.array(block["places"].to_pylist(), np.int64)

        def run(batches: Iterable[pa.RecordBatch], names: list[str] = names, own: np.ndarray = own) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                by_name = np.argsort(np.argsort(np.array([n.encode() for n in batch.column(0).to_pylist()], object)))
                for name, bot in zip(names, own):
                    distance = np.abs(x - bot).sum(1)
                    best = np.lexsort((by_name, distance))[:k]
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(best)), batch.column(0).take(pa.array(best)), pa.array(distance[best])], names=["bot", KEY, "distance"])

        found.append(candidates.mapInArrow(run, schema))
    rows = reduce(DataFrame.unionByName, found) if found else features.sparkSession.createDataFrame([], schema)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("bot", "rank", KEY, "distance")
