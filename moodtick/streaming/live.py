"""Hourly tweet sentiment beside one coin's quotes, kept up to date while both streams arrive.

Both streams run as one query, so that one checkpoint covers them.  A micro-batch
adds what it brings to sums per hour, and then states anew the hours that either
side changed.  Sums never expire: a tweet or a quote counts in its own hour,
however late it comes, and neither stream waits for the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.functions.time import hour_start
from moodtick.operators.market import filter_symbol
from moodtick.operators.views import MEAN_NAMES
from moodtick.sources.lake import read_table_or_empty
from moodtick.sources.lexicons import Lexicons
from moodtick.sources.listings import flatten_listings, parse_responses
from moodtick.streaming import changelog
from moodtick.streaming.messages import MESSAGE_COLUMNS
from moodtick.streaming.tweets import ingest_batch

#: Market columns and the names of their hourly means.
MARKET_MEANS = {"price": "price", "volume_24h": "volume", "market_cap": "market_cap", "cmc_rank": "rank"}

_TWEET_SUMS = "window_start timestamp, tweets bigint, scored bigint, " + ", ".join(f"sum_{c} double" for c in MEAN_NAMES) + ", batch_id bigint"
_MARKET_SUMS = "window_start timestamp, quotes bigint, " + ", ".join(
    f"count_{c} bigint, sum_{c} double" for c in MARKET_MEANS) + ", batch_id bigint"


def both_streams(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """Tweet messages and listing responses as one stream of ``message`` and ``response``; one of them is null."""
    message, response = F.struct(*MESSAGE_COLUMNS), F.struct("response_id", "fetched_at", "json_data")
    one = messages.select(message.alias("message")).withColumn("response", F.lit(None).cast(responses.select(response.alias("r")).schema["r"].dataType))
    other = responses.select(response.alias("response")).withColumn("message", F.lit(None).cast(one.schema["message"].dataType))
    return one.unionByName(other)


def update_hours(batch: DataFrame, batch_id: int, out: str, lex: Lexicons, symbol: str = "BTC") -> None:
    """Load one micro-batch of ``both_streams`` and state its hours anew. A replayed micro-batch replaces its own output."""
    spark = batch.sparkSession
    ingest_batch(batch.where("message is not null").select("message.*"), batch_id, out, lex)
    market = filter_symbol(flatten_listings(parse_responses(batch.where("response is not null").select("response.*"))), symbol)
    sums = [f(c).alias(f"{name}_{c}") for c in MARKET_MEANS for name, f in (("count", F.count), ("sum", F.sum))]
    changelog.write_batch_partition(
        market.groupBy(hour_start("last_updated").alias("window_start")).agg(F.count("*").alias("quotes"), *sums), f"{out}/market_increments", batch_id)

    tweets = read_table_or_empty(spark, f"{out}/hourly_increments", _TWEET_SUMS)
    quotes = read_table_or_empty(spark, f"{out}/market_increments", _MARKET_SUMS)
    changed = tweets.select("window_start", "batch_id").union(quotes.select("window_start", "batch_id")).where(
        (F.col("batch_id") == batch_id) & F.col("window_start").isNotNull()).select("window_start").distinct()
    hours = _summed(tweets, changed).join(_summed(quotes, changed), "window_start", "full_outer")
    changelog.write_batch_partition(hours, f"{out}/live_hours", batch_id)


def _summed(increments: DataFrame, hours: DataFrame) -> DataFrame:
    values = [c for c in increments.columns if c not in ("window_start", "batch_id")]
    return increments.join(hours, "window_start", "left_semi").groupBy("window_start").agg(*[F.sum(c).alias(c) for c in values])


def live_price_vs_sentiment(spark: SparkSession, out: str) -> DataFrame:
    """Hours with a tweet and a quote: number of tweets, mean scores, and the coin's mean price, volume, market cap and rank."""
    hours = changelog.latest(spark, f"{out}/live_hours", ["window_start"]).where("tweets > 0 and quotes > 0")
    return hours.select(
        F.col("window_start").alias("hour_start"), "tweets",
        *[F.try_divide(f"sum_{c}", "scored").alias(name) for c, name in MEAN_NAMES.items()],
        *[F.try_divide(f"sum_{c}", f"count_{c}").alias(name) for c, name in MARKET_MEANS.items()])
