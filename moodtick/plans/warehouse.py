"""Warehouse tables derived in batch from the landed inputs under one root folder.

Each function returns the table an hourly run-by-run load arrives at after
every run, computed in one pass: keyed tables keep each key's first-landed
valid row, snapshot tables keep every response.  ``moodtick.plans.loads``
builds the same tables incrementally with files, gates and a commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtick.operators import market as market_ops
from moodtick.operators import social, trends
from moodtick.session import new_work_dir
from moodtick.sources import candles as candle_source
from moodtick.sources import listings as listing_source
from moodtick.sources import tables
from moodtick.sources.lexicons import Lexicons
from moodtick.sources.tables import settled


def lexicons(spark: SparkSession, root: str) -> Lexicons:
    return Lexicons.load(spark, root)


def final_tweets(spark: SparkSession, root: str, lex: Lexicons | None = None) -> DataFrame:
    return social.final_tweets(tables.tweets(spark, root), lex or lexicons(spark, root))


def final_posts(spark: SparkSession, root: str, lex: Lexicons | None = None) -> DataFrame:
    return social.final_posts(tables.forum_posts(spark, root), lex or lexicons(spark, root))


def parsed_listings(spark: SparkSession, root: str) -> DataFrame:
    return listing_source.parse_responses(tables.listing_responses(spark, root))


def final_market(spark: SparkSession, root: str) -> DataFrame:
    return listing_source.flatten_listings(parsed_listings(spark, root))


def final_coin_tags(spark: SparkSession, root: str) -> DataFrame:
    return listing_source.listing_tags(parsed_listings(spark, root))


def all_candles(spark: SparkSession, root: str) -> DataFrame:
    return candle_source.read_candles(tables.candle_responses(spark, root))


def loaded_candles(spark: SparkSession, root: str) -> DataFrame:
    return market_ops.closed_candles(all_candles(spark, root))


def first_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return social.tweet_hashtags(tables.tweets(spark, root))


def all_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return social.tweet_hashtags(tables.tweets(spark, root), all_tags=True)


def coin_mentions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Each mention of a coin in a loaded tweet, and the quotes of all coins.

    Quotes and hashtags are needed several times, so they are stored rather than parsed each time.
    """
    quotes = final_market(spark, root).select("symbol", "last_updated", "price", "response_id", "cmc_rank", "name")
    quotes = settled(quotes, new_work_dir(spark, "quotes"))
    tags = settled(all_hashtags(spark, root), new_work_dir(spark, "hashtags"))
    return trends.symbol_mentions(final_tweets(spark, root), tags, trends.hashtag_symbols(tags, quotes)), quotes
