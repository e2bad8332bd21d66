"""Structured Streaming jobs over listing responses: moving averages and latest quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.sources.listings import coin_elements, parse_responses


def quotes(responses: DataFrame) -> DataFrame:
    """One row per coin element of each response: symbol, event time, price, rank, 24 h change."""
    coins = coin_elements(parse_responses(responses))
    coin = F.col("coin")
    return coins.select(
        "response_id", "fetched_at",
        F.try_variant_get(coin, "$.symbol", "string").alias("symbol"),
        F.try_variant_get(coin, "$.last_updated", "timestamp").alias("last_updated"),
        F.try_variant_get(coin, "$.quote.USD.price", "double").alias("price"),
        F.try_variant_get(coin, "$.cmc_rank", "bigint").alias("cmc_rank"),
        F.try_variant_get(coin, "$.quote.USD.percent_change_24h", "double").alias("percent_change_24h"),
    )


def moving_average(responses: DataFrame, width: str = "1 hour", slide: str = "15 minutes",
                   delay: str | None = None) -> DataFrame:
    """Mean USD price per symbol over sliding event-time windows of ``last_updated``.

    With ``delay`` a watermark bounds the state and drops quotes later than
    that; without it every quote counts and window state is kept.
    """
    q = quotes(responses).where(F.col("price").isNotNull() & F.col("last_updated").isNotNull())
    if delay:
        q = q.withWatermark("last_updated", delay)
    agg = q.groupBy("symbol", F.window("last_updated", width, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("quotes"), F.avg("price").alias("average_price"))
    return agg.select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "quotes", "average_price")


def latest_quotes(responses: DataFrame) -> DataFrame:
    """Per symbol: the quote with the greatest ``last_updated`` and the number of quotes seen.

    Ties go to the later fetch, then the larger response id, then the smaller rank.
    """
    q = quotes(responses)
    order = F.struct(
        F.col("last_updated"), F.col("fetched_at"), F.col("response_id"),
        (-F.coalesce(F.col("cmc_rank"), F.lit(2**62))).alias("neg_rank"),
        F.col("price"), F.col("cmc_rank"), F.col("percent_change_24h"),
    )
    agg = q.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.max(order).alias("m"), F.count(F.lit(1)).alias("quotes"))
    return agg.select("symbol", F.col("m.last_updated").alias("last_updated"), F.col("m.price").alias("price"),
                      F.col("m.cmc_rank").alias("cmc_rank"), F.col("m.percent_change_24h").alias("percent_change_24h"),
                      "quotes")
