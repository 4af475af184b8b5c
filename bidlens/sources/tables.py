"""Typed readers for the tables the jobs consume.

Each reader selects its columns by name and casts them, so a scan reads only
what the schema names and Catalyst can prune further and push filters down.
Paths are arguments; a table folder holds ``<name>.parquet`` files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BID_SCHEMA = T.StructType(
    [
        T.StructField("bid_id", T.LongType()),
        T.StructField("bidder_id", T.StringType()),
        T.StructField("auction", T.StringType()),
        T.StructField("merchandise", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)
BID_COLUMNS = [f.name for f in BID_SCHEMA.fields]
# The text attributes of a bid, in table order.
BID_TEXT_COLUMNS = ["bidder_id", "auction", "merchandise", "device", "country", "ip", "url"]

UPLOAD_TEXT_COLUMNS = ["bid_id", "bidder_id", "auction", "merchandise", "device", "time", "country", "ip", "url"]
UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_row_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in UPLOAD_TEXT_COLUMNS]
)

ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("bidder_id", T.StringType()),
        T.StructField("payment_account", T.StringType()),
        T.StructField("address", T.StringType()),
    ]
)
TRAIN_SCHEMA = T.StructType(ROSTER_SCHEMA.fields + [T.StructField("outcome", T.IntegerType())])

VOTE_SCHEMA = T.StructType(
    [
        T.StructField("bidder_id", T.StringType()),
        T.StructField("bag", T.IntegerType()),
        T.StructField("outcome", T.IntegerType()),
        T.StructField("vote", T.IntegerType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(table_path(folder, name)), schema)


def read_bids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bids", BID_SCHEMA)


def read_network_bids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "network_bids", BID_SCHEMA)


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bid_uploads", UPLOAD_SCHEMA)


def read_train(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "train_bidders", TRAIN_SCHEMA)


def read_test(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "test_bidders", ROSTER_SCHEMA)


def read_votes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bag_votes", VOTE_SCHEMA)
