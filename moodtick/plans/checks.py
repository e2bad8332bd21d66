"""Data-quality jobs over the landed inputs and the warehouse tables derived from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.functions.text import clean_text
from moodtick.functions.time import epoch_seconds_to_ts
from moodtick.operators import quality, social
from moodtick.operators.coverage import missing_hours
from moodtick.plans import warehouse as wh
from moodtick.sources import candles as candle_source
from moodtick.sources import tables
from moodtick.sources.listings import coin_elements
from moodtick.sources.tables import INPUT_TABLES

TWEET_NOT_NULL = ["tweet_id", "text", "clean_text", "created_at", "source", "retweets", "replies", "likes",
                  "quote_count"]
POST_NOT_NULL = ["reddit_post_id", "created_utc", "author", "title", "neu", "pos", "neg", "compound"]


def row_count_gate(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows per source and run hour, with the pass flag that stops promotion of an empty run."""
    tw = quality.row_counts_by_run(tables.tweets(spark, root), "tweets")
    fp = quality.row_counts_by_run(tables.forum_posts(spark, root), "forum_posts")
    parsed = wh.parsed_listings(spark, root)
    coins = F.coalesce(F.size(F.try_variant_get("json_data", "$.data", "array<variant>")), F.lit(0))
    ls = quality.row_counts_by_run(parsed.withColumn("n", F.greatest(coins, F.lit(0))), "listing_responses",
                                   weight=F.col("n"))
    arrays = candle_source.candle_arrays(tables.candle_responses(spark, root))
    cn = quality.row_counts_by_run(arrays, "candle_responses",
                                   weight=F.coalesce(F.size("candles"), F.lit(0)))
    return tw.unionByName(fp).unionByName(ls).unionByName(cn)


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every top-level column of every input table; any null fails the column."""
    reports = [quality.null_counts(tables.read_table(spark, root, name), name) for name in INPUT_TABLES]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _staged_tweet_columns(raw: DataFrame) -> DataFrame:
    pm = F.col("public_metrics")
    return raw.select(
        F.col("id").alias("tweet_id"), "text", clean_text("text").alias("clean_text"), "created_at", "source",
        pm["retweet_count"].alias("retweets"), pm["reply_count"].alias("replies"),
        pm["like_count"].alias("likes"), pm["quote_count"].alias("quote_count"))


def _staged_post_columns(raw: DataFrame) -> DataFrame:
    # Scores are null exactly when the title is null, so the score rules are
    # checked on the title without scoring every row.
    title = F.col("title")
    return raw.select(
        F.col("id").alias("reddit_post_id"), epoch_seconds_to_ts("created_utc").alias("created_utc"),
        "author", "title", *[title.alias(c) for c in ("neu", "pos", "neg", "compound")])


def contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each staging not-null rule, and market symbols longer than four code points."""
    t = quality.check_contract(_staged_tweet_columns(tables.tweets(spark, root)), "staged_tweets", TWEET_NOT_NULL)
    p = quality.check_contract(_staged_post_columns(tables.forum_posts(spark, root)), "staged_posts",
                               POST_NOT_NULL)
    m = quality.check_contract(wh.final_market(spark, root), "market", ["symbol"], {"symbol": 4})
    return t.unionByName(p).unionByName(m)


def key_report(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate counts of declared keys and orphan counts of declared foreign keys."""
    raw = tables.tweets(spark, root)
    loaded = social.first_landed_tweets(raw, ()).select(F.col("id").alias("tweet_id"))
    market = wh.final_market(spark, root)
    none = F.lit(None).cast("bigint")

    def dup(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        return quality.duplicate_keys(df, keys).select(
            F.lit(name).alias("check_name"), "duplicates", none.alias("orphans"))

    def orphan(name: str, child: DataFrame, parent: DataFrame, key: str, distinct: bool) -> DataFrame:
        return quality.orphan_keys(child, parent, key, distinct).select(
            F.lit(name).alias("check_name"), none.alias("duplicates"), "orphans")

    return (
        dup("tweets_id", raw, ["id"])
        .unionByName(dup("posts_id", tables.forum_posts(spark, root), ["id"]))
        .unionByName(dup("market_symbol_time", market, ["symbol", "last_updated"]))
        .unionByName(orphan("hashtags_tweet", wh.first_hashtags(spark, root), loaded, "tweet_id", False))
        .unionByName(orphan("tags_symbol", wh.final_coin_tags(spark, root), market, "symbol", True))
    )


def backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of hours that the runs of each source, and of each trading pair, missed."""
    coins = coin_elements(wh.parsed_listings(spark, root))
    covered = [
        tables.tweets(spark, root).select(F.lit("tweets"), F.lit(""), "fetched_at"),
        tables.forum_posts(spark, root).select(F.lit("forum_posts"), F.lit(""), "fetched_at"),
        coins.select(F.lit("listing_responses"), F.lit(""), "fetched_at"),
        wh.loaded_candles(spark, root).select(F.lit("candle_responses"), "symbol", "open_time"),
    ]
    rows = reduce(DataFrame.union, covered).toDF("source_table", "symbol", "at")
    return missing_hours(rows, ["source_table", "symbol"], "at")
