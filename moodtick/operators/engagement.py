"""The newest engagement counts of every tweet and post, kept by id and updated run by run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.sources.lake import read_table_or_empty

COUNTS = ("retweets", "replies", "likes", "quote_count", "votes")
SCHEMA = ("network string, post_id string, loaded boolean, fetch_times array<timestamp>, last_fetched_at timestamp, "
          + ", ".join(f"{c} bigint" for c in COUNTS) + ", bucket int, version string")
#: Buckets of ids; a run rewrites only those that hold one of its items.
BUCKETS = 64


def tweet_fetches(raw: DataFrame) -> DataFrame:
    """Fetches that brought metrics, in one shape for both networks; ``loaded`` marks rows that may load."""
    counts = {"retweets": "retweet_count", "replies": "reply_count", "likes": "like_count", "quote_count": "quote_count"}
    return raw.where("id is not null and public_metrics is not null").select(
        F.lit("twitter").alias("network"), F.col("id").alias("post_id"),
        F.expr("text is not null and source is not null and created_at is not null").alias("loaded"), "fetched_at",
        *[F.col(f"public_metrics.{field}").alias(name) for name, field in counts.items()], F.lit(None).cast("bigint").alias("votes"))


def post_fetches(raw: DataFrame) -> DataFrame:
    return raw.where("id is not null").select(
        F.lit("forum").alias("network"), F.col("id").alias("post_id"),
        F.expr("author is not null and title is not null and created_utc is not null").alias("loaded"), "fetched_at",
        *[F.lit(None).cast("bigint").alias(c) for c in COUNTS[:-1]], F.col("score").alias("votes"))


def apply_fetches(spark: SparkSession, path: str, fetches: DataFrame) -> None:
    """Merge fetches into the stored counts.

    The counts of the latest fetch stay, so it doesn't matter in which order or how
    often runs are applied.  Each bucket is written as a new version, and one small
    file then names the versions in force, so a stop midway changes nothing.
    """
    new = fetches.groupBy("network", "post_id", "fetched_at").agg(
        F.max("loaded").alias("loaded"), *[F.max(c).alias(c) for c in COUNTS])
    bucket = F.pmod(F.xxhash64("network", "post_id"), F.lit(BUCKETS)).cast("int").alias("bucket")
    new = new.select("network", "post_id", "loaded", F.array("fetched_at").alias("fetch_times"),
                     F.col("fetched_at").alias("last_fetched_at"), *COUNTS, bucket)
    touched = F.broadcast(new.select("bucket").distinct())
    old = stored(spark, path).join(touched, "bucket", "left_semi").select(*new.columns)
    at_last = lambda c: F.max(F.struct("last_fetched_at", c))[c].alias(c)
    merged = old.union(new).groupBy("bucket", "network", "post_id").agg(
        F.max("loaded").alias("loaded"), F.array_distinct(F.flatten(F.collect_set("fetch_times"))).alias("fetch_times"),
        F.max("last_fetched_at").alias("last_fetched_at"), *[at_last(c) for c in COUNTS])
    version = uuid.uuid4().hex
    merged.withColumn("version", F.lit(version)).repartition("bucket").write.mode("append").partitionBy("version", "bucket").parquet(f"{path}/rows")
    log = read_table_or_empty(spark, f"{path}/log", "bucket int, version string, number bigint")
    number = (log.agg(F.max("number")).first()[0] or 0) + 1
    written = spark.read.schema(SCHEMA).parquet(f"{path}/rows").where(F.col("version") == version).select("bucket").distinct()
    written.select("bucket", F.lit(version).alias("version"), F.lit(number).cast("bigint").alias("number")).coalesce(1).write.mode(
        "append").parquet(f"{path}/log")


def stored(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts of all items, each bucket in its newest version."""
    log = read_table_or_empty(spark, f"{path}/log", "bucket int, version string, number bigint")
    newest = log.groupBy("bucket").agg(F.max_by("version", "number").alias("version"))
    return read_table_or_empty(spark, f"{path}/rows", SCHEMA).join(F.broadcast(newest), ["bucket", "version"], "left_semi")
