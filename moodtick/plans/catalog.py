"""Expose the warehouse tables and dashboard views to SQL under their names."""

from __future__ import annotations

from pyspark.sql import SparkSession

from moodtick.operators import market as market_operators
from moodtick.operators import views
from moodtick.plans import dashboard
from moodtick.plans import warehouse as wh


def register_warehouse(spark: SparkSession, root: str, symbol: str = "BTC") -> list[str]:
    """Register the final tables and the five dashboard views as temporary views; returns their names.

    Views are plans, not copies: each query against them reads the landed
    tables under ``root`` again, so they always reflect the current input.
    """
    lex = wh.lexicons(spark, root)
    tweets = wh.final_tweets(spark, root, lex)
    posts = wh.final_posts(spark, root, lex)
    market = wh.final_market(spark, root)
    hashtags = wh.first_hashtags(spark, root)
    tables = {
        "final_tweets": tweets,
        "final_posts": posts,
        "final_market": market,
        "final_hashtags": hashtags,
        "final_coin_tags": wh.final_coin_tags(spark, root),
        "candle_facts": market_operators.candle_facts(wh.loaded_candles(spark, root)),
        "post_hourly_sentiment": views.post_hourly_sentiment(posts, market),
        "tweet_hourly_sentiment": views.tweet_hourly_sentiment(tweets, market),
        "tweet_hourly_percent": views.tweet_hourly_percent(tweets),
        "price_vs_sentiment": views.price_vs_sentiment(tweets, market, symbol),
        "hashtags_last_hour": dashboard.hashtags_last_hour(spark, root),
        "distinct_mentions": views.distinct_mentions(tweets, hashtags),
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)
