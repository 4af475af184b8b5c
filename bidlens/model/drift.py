"""How far features differ between two sets of bidders.

The distance is that of Kolmogorov and Smirnov: the greatest difference between the shares of both sets that lie at
or below a value.  Values are counted first, then summed up in order across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.model.sets import KEY
from bidlens.operators.quantiles import wide_quantiles
from bidlens.operators.ranks import running_sums
from bidlens.plans.features import FEATURE_COLUMNS
from bidlens.session import stored

SIDES = ["train", "test"]


def feature_values(rows: DataFrame) -> DataFrame:
    """(bidder_id, feature, value): a row for every feature of a bidder."""
    each = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURE_COLUMNS])
    return rows.select(KEY, F.explode(each).alias("v")).select(KEY, "v.feature", "v.value")


def feature_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """(feature, distance, train_median, test_median) of each feature.

    Where a set has no rows, its median and every distance are null.
    """
    sides = [feature_values(rows).withColumn("side", F.lit(s)) for s, rows in zip(SIDES, (train, test))]
    values = stored(sides[0].unionByName(sides[1]), "feature-values")
    counts = values.groupBy("feature", "value").agg(*[F.count_if(F.col("side") == s).alias(s) for s in SIDES])
    totals = counts.groupBy("feature").agg(*[F.sum(s).alias(f"{s}_all") for s in SIDES])
    share = [F.try_divide(F.col(s), F.col(f"{s}_all")) for s in SIDES]
    distance = running_sums(counts, "feature", "value", SIDES).join(totals, "feature").groupBy("feature").agg(
        F.max(F.abs(share[0] - share[1])).alias("distance")
    )
    medians = [
        wide_quantiles(values.where(F.col("side") == s), ["feature"], "value", [KEY], {f"{s}_median": 0.5}) for s in SIDES
    ]
    every = train.sparkSession.createDataFrame([(c,) for c in FEATURE_COLUMNS], "feature string")
    return every.join(distance, "feature", "left").join(medians[0], "feature", "left").join(medians[1], "feature", "left")
