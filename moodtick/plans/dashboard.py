"""Dashboard jobs: hourly sentiment beside prices, percentages and hashtag views.

Every job takes a session and the folder holding the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.functions.text import clean_text
from moodtick.functions.time import hour_start
from moodtick.operators import forecast, social, views
from moodtick.operators.nearest import join_nearest
from moodtick.operators.rows import descending_long, first_by
from moodtick.operators.search import TERM
from moodtick.operators.word_odds import term_odds
from moodtick.plans import warehouse as wh
from moodtick.session import new_work_dir
from moodtick.sources import tables
from moodtick.sources.tables import settled


def price_vs_sentiment(spark: SparkSession, root: str, symbol: str = "BTC") -> DataFrame:
    """Flagship: hourly mean tweet scores beside one coin's mean price, volume, cap and rank."""
    return views.price_vs_sentiment(wh.final_tweets(spark, root), wh.final_market(spark, root), symbol)


def post_hourly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean post-title scores beside the mean price of every coin quoted that hour."""
    return views.post_hourly_sentiment(wh.final_posts(spark, root), wh.final_market(spark, root))


def post_hourly_sentiment_btc(spark: SparkSession, root: str, symbol: str = "BTC") -> DataFrame:
    """The forum hourly view with its price restricted to one symbol."""
    return views.post_hourly_sentiment(wh.final_posts(spark, root), wh.final_market(spark, root), symbol)


def tweet_hourly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean tweet scores for hours in which any coin was quoted."""
    return views.tweet_hourly_sentiment(wh.final_tweets(spark, root), wh.final_market(spark, root))


def tweet_hourly_percent(spark: SparkSession, root: str) -> DataFrame:
    """Hourly score percentages as historically computed (positive and negative divided twice)."""
    return views.tweet_hourly_percent(wh.final_tweets(spark, root), corrected=False)


def tweet_hourly_percent_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Hourly score percentages from the sums, so the three shares add to about 100."""
    return views.tweet_hourly_percent(wh.final_tweets(spark, root), corrected=True)


def _tweet_keys(spark: SparkSession, root: str) -> DataFrame:
    """Loaded tweets without scores: the hashtag views only need id and time."""
    from moodtick.operators.social import first_landed_tweets
    from moodtick.sources import tables

    rows = first_landed_tweets(tables.tweets(spark, root), ("created_at",))
    return rows.select(F.col("id").alias("tweet_id"), "created_at")


def distinct_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posting times per first hashtag over all loaded tweets, with tweet counts."""
    return views.distinct_mentions(_tweet_keys(spark, root), wh.first_hashtags(spark, root))


def hashtags_last_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posting times per first hashtag in the hour before the newest tweet, cumulative by day."""
    tweets = _tweet_keys(spark, root)
    as_of = tweets.agg(F.max("created_at")).scalar()
    return views.hashtags_last_hour(tweets, wh.first_hashtags(spark, root), as_of)


def sentiment_vs_candles(spark: SparkSession, root: str, pair: str = "BTCUSDT") -> DataFrame:
    """Hourly mean tweet scores beside the same hour's candle of one pair and its return."""
    tweets = wh.final_tweets(spark, root)
    hourly = tweets.groupBy(hour_start("created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("tweets"),
        *[F.avg(src).alias(dst) for src, dst in views.MEAN_NAMES.items()],
    )
    candles = wh.loaded_candles(spark, root).where(F.col("symbol") == pair).select(
        F.col("open_time").alias("hour_start"), "open", "close", "volume_1h")
    joined = hourly.join(candles, "hour_start")
    return joined.select(
        "hour_start", "tweets", *views.MEAN_NAMES.values(), "open", "close", "volume_1h",
        (F.try_divide(F.col("close"), F.col("open")) - 1).alias("candle_return"),
    )


def forum_vs_twitter_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: tweet and post counts and mean compound side by side, and their gap."""
    lex = wh.lexicons(spark, root)
    t = wh.final_tweets(spark, root, lex).groupBy(hour_start("created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("tweets"), F.avg("compound").alias("tweet_compound"))
    p = wh.final_posts(spark, root, lex).groupBy(hour_start("created_utc").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("compound").alias("post_compound"))
    j = t.join(p, "hour_start", "full_outer")
    return j.select(
        "hour_start",
        F.coalesce("tweets", F.lit(0)).alias("tweets"), "tweet_compound",
        F.coalesce("posts", F.lit(0)).alias("posts"), "post_compound",
        (F.col("tweet_compound") - F.col("post_compound")).alias("gap"),
    )


def sentiment_price_correlation(spark: SparkSession, root: str, symbol: str = "BTC") -> DataFrame:
    """Pearson correlation of hourly mean compound with price, and with the next hour's price change."""
    v = views.price_vs_sentiment(wh.final_tweets(spark, root), wh.final_market(spark, root), symbol)
    hours = settled(v.select(
        F.make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0)).alias("h"),
        "average_compound_score", "price"), new_work_dir(spark, "hours"))
    nxt = hours.select((F.col("h") - F.expr("INTERVAL 1 HOUR")).alias("h"), F.col("price").alias("next_price"))
    paired = hours.join(nxt, "h", "left").withColumn(
        "change", F.try_divide(F.col("next_price"), F.col("price")) - 1)

    def pearson(x: str, y: str):
        ok = F.col(x).isNotNull() & F.col(y).isNotNull()
        n = F.count(F.when(ok, 1))
        a, b = F.when(ok, F.col(x)), F.when(ok, F.col(y))
        # Without variance there is no correlation, and the division gives null.
        return F.when(n >= 2, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)))

    out = paired.agg(
        F.count(F.lit(1)).alias("hours"),
        pearson("average_compound_score", "price").alias("price_correlation"),
        pearson("average_compound_score", "change").alias("next_hour_correlation"),
    )
    return out.select(F.lit(symbol).alias("symbol"), "hours", "price_correlation", "next_hour_correlation")


def forecast_next_hour_return(spark: SparkSession, root: str, pair: str = "BTCUSDT") -> DataFrame:
    """Each next hour's return of one pair, forecast from tweet sentiment by the hours before, beside the return that came."""
    hourly = wh.final_tweets(spark, root).groupBy(hour_start("created_at").alias("hour_start")).agg(F.avg("compound").alias("x"))
    hourly = settled(hourly, new_work_dir(spark, "hours"))
    candles = wh.loaded_candles(spark, root).where(F.col("symbol") == pair)
    returns = candles.select((F.col("open_time") - F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
                             (F.try_divide("close", "open") - 1).alias("y"))
    found = forecast.forecast_hours(hourly.where("x is not null").join(returns, "hour_start", "left"))
    return found.select((F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"), "training_hours",
                        F.col("forecast").alias("forecast_return"), F.col("y").alias("actual_return"))


def price_reaction(spark: SparkSession, root: str) -> DataFrame:
    """Each mention of a coin in a tweet, with the coin's last price before it and its first price an hour or more later."""
    mentions, quotes = wh.coin_mentions(spark, root)
    # Both searches for a quote read the mentions twice.
    return price_moves(settled(mentions, new_work_dir(spark, "mentions")), quotes)


def price_moves(mentions: DataFrame, market: DataFrame) -> DataFrame:
    """``mentions`` with the quotes before and an hour after ``created_at``, and the return between them."""
    quotes = first_by(
        market.where("symbol is not null and price is not null and last_updated is not null").select(
            "symbol", F.col("last_updated").alias("quoted_at"), "price", "response_id", "cmc_rank", "name"),
        ["symbol", "quoted_at"], [descending_long("response_id"), F.col("cmc_rank").isNull(), F.col("cmc_rank"), F.col("name").isNull(), F.col("name")])
    later = mentions.withColumn("later", F.col("created_at") + F.expr("INTERVAL 1 HOUR"))
    found = join_nearest(later, quotes, "symbol", "created_at", "earlier_quote", before=True)
    found = join_nearest(found, quotes, "symbol", "later", "later_quote", before=False)
    return found.select(
        "tweet_id", "symbol", "created_at", "compound",
        F.col("earlier_quote.price").alias("price_before"), F.col("earlier_quote.quoted_at").alias("quoted_before"),
        F.col("later_quote.price").alias("price_after"), F.col("later_quote.quoted_at").alias("quoted_after"),
        (F.try_divide("later_quote.price", "earlier_quote.price") - 1).alias("price_return"))


def words_before_price_moves(spark: SparkSession, root: str, pair: str = "BTCUSDT") -> DataFrame:
    """How much likelier each word is in tweets before an hour in which a pair rose than before one in which it fell."""
    moves = wh.loaded_candles(spark, root).where((F.col("symbol") == pair) & (F.col("close") != F.col("open"))).select(
        (F.col("open_time") - F.expr("INTERVAL 1 HOUR")).alias("hour"), (F.col("close") > F.col("open")).alias("rising"))
    tweets = social.first_landed_tweets(tables.tweets(spark, root), ("text", "created_at")).select(
        hour_start("created_at").alias("hour"), F.regexp_extract_all(F.lower(clean_text("text")), F.lit(TERM), F.lit(0)).alias("terms"))
    return term_odds(tweets.join(moves, "hour"), "terms", "rising")
