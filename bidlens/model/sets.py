"""Attach bidder features to the rosters.

Labels: per distinct training bidder, outcome 1 if any non-null label is 1,
else 0; bidders with only null labels are dropped.  Keys match by exact
string equality.  Test bidders without bids get the default score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.plans.features import FEATURE_COLUMNS

KEY = "bidder_id"


def labels(train: DataFrame) -> DataFrame:
    return (
        train.where(F.col("outcome").isNotNull())
        .groupBy(KEY)
        .agg(F.max(F.when(F.col("outcome") == 1, 1).otherwise(0)).cast("int").alias("outcome"))
    )


def training_set(train: DataFrame, features: DataFrame) -> DataFrame:
    """Labelled bidders that have bids, with their 37 features."""
    return labels(train).join(features, KEY, "inner").select(KEY, "outcome", *FEATURE_COLUMNS)


def test_bidders(test: DataFrame) -> DataFrame:
    return test.select(KEY).where(F.col(KEY).isNotNull()).distinct()


def scoring_set(test: DataFrame, features: DataFrame) -> DataFrame:
    return test_bidders(test).join(features, KEY, "inner").select(KEY, *FEATURE_COLUMNS)


def cold_start_scores(test: DataFrame, bids: DataFrame, default: float = 0.0) -> DataFrame:
    """Test bidders who never bid, each with the default score."""
    active = bids.select(KEY).distinct()
    return test_bidders(test).join(active, KEY, "left_anti").select(KEY, F.lit(float(default)).alias("prediction"))


def predictor_columns(exclude: Sequence[str] = ()) -> list[str]:
    return [c for c in FEATURE_COLUMNS if c not in set(exclude)]


def predictor_vectors(training: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """bidder_id, label (double) and the predictor array in feature-table order."""
    cols = predictor_columns(exclude)
    return training.select(
        KEY,
        F.col("outcome").cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
    )


def label_balance(train: DataFrame, bids: DataFrame) -> DataFrame:
    active = bids.select(KEY).distinct().withColumn("_bid", F.lit(True))
    t = labels(train).join(active, KEY, "left")
    counts = t.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("bidders"), F.count_if(F.coalesce(F.col("_bid"), F.lit(False))).alias("with_bids")
    )
    total = counts.agg(F.sum("with_bids").alias("_total"))
    return counts.crossJoin(total).select(
        "outcome", "bidders", "with_bids",
        F.when(F.col("_total") > 0, F.col("with_bids") / F.col("_total")).alias("share"),
    )


def roster_checks(train: DataFrame, test: DataFrame, bids: DataFrame) -> DataFrame:
    active = bids.select(KEY).distinct().withColumn("_bid", F.lit(True))
    train_ids = train.select(KEY).distinct().withColumn("_other", F.lit(True))
    test_ids = test.select(KEY).distinct().withColumn("_other", F.lit(True))

    def one(name, roster, other, with_labels):
        per = roster.groupBy(KEY).agg(
            F.count(F.lit(1)).alias("_rows"),
            *(
                [F.max((F.col("outcome") == 1).cast("int")).alias("_has1"),
                 F.max((F.col("outcome") == 0).cast("int")).alias("_has0"),
                 F.count_if(F.col("outcome").isNull()).alias("_nulls")]
                if with_labels else []
            ),
        )
        per = per.join(active, KEY, "left").join(other, KEY, "left")
        aggs = [
            F.sum("_rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("bidders"),
            (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
            F.count_if(F.coalesce(F.col("_bid"), F.lit(False))).alias("with_bids"),
            F.count_if(~F.coalesce(F.col("_bid"), F.lit(False))).alias("without_bids"),
            F.count_if(F.coalesce(F.col("_other"), F.lit(False))).alias("in_other_roster"),
        ]
        if with_labels:
            aggs += [
                F.count_if((F.col("_has1") == 1) & (F.col("_has0") == 1)).alias("conflicting"),
                F.sum("_nulls").cast("long").alias("null_outcome"),
            ]
        else:
            aggs += [F.lit(None).cast("long").alias("conflicting"), F.lit(None).cast("long").alias("null_outcome")]
        return per.agg(*aggs).select(F.lit(name).alias("roster"), "*")

    return one("train", train, test_ids, True).unionByName(one("test", test, train_ids, False))


def feature_profile_by_label(training: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per feature and class: bidders, mean, exact median, minimum and maximum."""
    from bidlens.operators.quantiles import grouped_quantiles

    items = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in FEATURE_COLUMNS]
    long = training.select(KEY, "outcome", F.explode(F.array(*items)).alias("_m")).select(
        KEY, "outcome", F.col("_m.feature").alias("feature"), F.col("_m.v").alias("v")
    )
    stats = long.groupBy("feature", "outcome").agg(
        F.count(F.lit(1)).alias("bidders"), F.avg("v").alias("mean"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"),
    )
    med = grouped_quantiles(long, ["feature", "outcome"], "v", [KEY], [0.5], partitions=partitions).select(
        "feature", "outcome", F.col("quantile").alias("median")
    )
    return stats.join(med, ["feature", "outcome"], "left").select(
        "feature", "outcome", "bidders", "mean", "median", "min_value", "max_value"
    )
