"""Readers for the landed input tables.

Each input is one parquet dataset ``<root>/<name>.parquet``.  Readers return
lazy DataFrames so that column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "tweets",
    "forum_posts",
    "listing_responses",
    "candle_responses",
    "tweet_messages",
    "lexicon_words",
    "lexicon_emoji",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tweets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tweets")


def forum_posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forum_posts")


def listing_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_responses")


def candle_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "candle_responses")


def tweet_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tweet_messages")


def settled(df: DataFrame, path: str) -> DataFrame:
    """A table written and read back, for several later steps."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
