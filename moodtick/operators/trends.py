"""Rankings and coin mentions: top-k per day, hashtag-to-symbol mapping, heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtick.functions.text import strip_whitespace
from moodtick.functions.time import hour_start
from moodtick.operators.broadcast import broadcast_if_small

# Buckets for the first round of a per-group top-k.
TOP_K_BUCKETS = 64


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, item: str,
                    rank_col: str = "rank") -> DataFrame:
    """Exact top-``k`` rows per group, ranked 1..k by ``order``.

    Round one ranks within ``(group, hash(item) % buckets)`` and keeps k rows
    per bucket; round two ranks the at most ``buckets * k`` survivors of each
    group.  No single task ever holds every row of a large group.
    """
    bucket = F.pmod(F.xxhash64(F.col(item)), F.lit(TOP_K_BUCKETS))
    first = Window.partitionBy(*group, bucket).orderBy(*order)
    survivors = df.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= k).drop("__r")
    second = Window.partitionBy(*group).orderBy(*order)
    ranked = survivors.withColumn(rank_col, F.row_number().over(second).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def coin_aliases(market: DataFrame) -> DataFrame:
    """``alias, symbol, rank``: each distinct coin under its lower-cased symbol and name."""
    coins = market.where(F.col("symbol").isNotNull()).groupBy("symbol", "name").agg(
        F.min("cmc_rank").alias("rank"))
    by_symbol = coins.select(F.lower("symbol").alias("alias"), "symbol", "rank")
    by_name = coins.where(F.col("name").isNotNull()).select(F.lower("name").alias("alias"), "symbol", "rank")
    return by_symbol.unionByName(by_name).distinct()


def hashtag_symbols(hashtags: DataFrame, market: DataFrame) -> DataFrame:
    """Each distinct hashtag that spells a coin's symbol or name (trimmed, any case) with that coin.

    The best (smallest) rank wins, ties to the smallest symbol.  Coins are few
    and checked small before broadcast; hashtags are joined by equality.
    """
    tags = hashtags.select("hashtag").where(F.col("hashtag").isNotNull()).distinct()
    aliases = broadcast_if_small(coin_aliases(market))
    matched = tags.join(aliases, F.lower(strip_whitespace(tags["hashtag"])) == aliases["alias"])
    order = F.struct(F.col("rank").isNull(), F.col("rank"), F.col("symbol"))
    best = matched.groupBy("hashtag").agg(F.min_by(F.struct("symbol", "rank"), order).alias("b"))
    return best.select("hashtag", "b.symbol", "b.rank")


def symbol_mentions(tweets: DataFrame, hashtags: DataFrame, symbols: DataFrame) -> DataFrame:
    """``tweet_id, symbol, created_at, compound`` for each loaded tweet naming a coin (once per coin)."""
    pairs = hashtags.select("tweet_id", "hashtag").join(symbols.select("hashtag", "symbol"), "hashtag").select(
        "tweet_id", "symbol").distinct()
    return pairs.join(tweets.select("tweet_id", "created_at", "compound"), "tweet_id")


def top_symbols_per_day(mentions: DataFrame, k: int = 5) -> DataFrame:
    daily = mentions.groupBy(F.to_date("created_at").alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("tweets"), F.avg("compound").alias("average_compound_score"))
    ranked = top_k_per_group(daily, ["day"], [F.col("tweets").desc(), F.col("symbol").asc()], k, "symbol")
    return ranked.select("day", "rank", "symbol", "tweets", "average_compound_score")


def symbol_hour_sentiment(mentions: DataFrame, market: DataFrame) -> DataFrame:
    hourly = mentions.groupBy("symbol", hour_start("created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("tweets"), F.avg("compound").alias("average_compound_score"))
    prices = market.groupBy("symbol", hour_start("last_updated").alias("hour_start")).agg(
        F.avg("price").alias("average_price"))
    return hourly.join(prices, ["symbol", "hour_start"], "left").select(
        "symbol", "hour_start", "tweets", "average_compound_score", "average_price")


def top_hashtags_per_day(tweets: DataFrame, hashtags: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hashtags carried by the most distinct tweets per UTC day (ties by code point order)."""
    joined = hashtags.select("tweet_id", "hashtag").join(tweets.select("tweet_id", "created_at"), "tweet_id")
    daily = joined.groupBy(F.to_date("created_at").alias("day"), "hashtag").agg(
        F.countDistinct("tweet_id").alias("tweets"))
    ranked = top_k_per_group(daily, ["day"], [F.col("tweets").desc(), F.col("hashtag").asc()], k, "hashtag")
    return ranked.select("day", "rank", "hashtag", "tweets")


def top_tags(occurrences: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tags over all occurrences with their counts.

    Counts are exact (a partial-then-final aggregate, so a hot tag is combined
    map-side) and the ranking is a distributed take-ordered; the estimates
    therefore carry no error.
    """
    counts = occurrences.groupBy("hashtag").agg(F.count(F.lit(1)).alias("estimated_count"))
    top = counts.orderBy(F.col("estimated_count").desc(), F.col("hashtag").asc()).limit(k)
    w = Window.orderBy(F.col("estimated_count").desc(), F.col("hashtag").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "hashtag", "estimated_count")
