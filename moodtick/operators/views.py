"""Dashboard views: hourly sentiment beside market data, percentages and hashtag counts.

The reference views join posts and market rows on the calendar hour and then
average.  Within one hour that join repeats each post once per market row and
each market row once per post; a uniform repetition leaves every mean as it
was, so each side is averaged per hour first and the two hour tables are
joined.  That is ``n + m`` rows of work instead of ``n * m`` and the join
inputs are bounded by the number of hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtick.functions.time import calendar_parts, hour_start
from moodtick.operators.market import filter_symbol
from moodtick.operators.social import filter_last_hour

MEAN_NAMES = {
    "neu": "average_neutral_score",
    "pos": "average_positive_score",
    "neg": "average_negative_score",
    "compound": "average_compound_score",
}


def _hourly_means(df: DataFrame, ts: str, columns: dict[str, str]) -> DataFrame:
    return df.groupBy(hour_start(ts).alias("hour_start")).agg(
        *[F.avg(src).alias(dst) for src, dst in columns.items()]
    ).where(F.col("hour_start").isNotNull())


def _with_calendar(df: DataFrame, rest: list[str]) -> DataFrame:
    return df.select(*calendar_parts("hour_start"), *rest)


def tweet_hour_means(tweets: DataFrame) -> DataFrame:
    return _hourly_means(tweets, "created_at", MEAN_NAMES)


def post_hour_means(posts: DataFrame) -> DataFrame:
    names = {"neutral_score": MEAN_NAMES["neu"], "positive_score": MEAN_NAMES["pos"],
             "negative_score": MEAN_NAMES["neg"], "compound": MEAN_NAMES["compound"]}
    return _hourly_means(posts, "created_utc", names)


def market_hour_means(market: DataFrame, columns: dict[str, str]) -> DataFrame:
    return _hourly_means(market, "last_updated", columns)


def price_vs_sentiment(tweets: DataFrame, market: DataFrame, symbol: str = "BTC") -> DataFrame:
    """Per hour: the four mean tweet scores beside one coin's mean price, volume, cap and rank."""
    m = market_hour_means(filter_symbol(market, symbol), {
        "price": "price", "volume_24h": "volume", "market_cap": "market_cap", "cmc_rank": "rank"})
    joined = tweet_hour_means(tweets).join(m, "hour_start", "inner")
    return _with_calendar(joined, [*MEAN_NAMES.values(), "price", "volume", "market_cap", "rank"])


def post_hourly_sentiment(posts: DataFrame, market: DataFrame, symbol: str | None = None) -> DataFrame:
    """Per hour: the four mean post scores beside the mean price of every coin (or one symbol)."""
    rows = market if symbol is None else filter_symbol(market, symbol)
    m = market_hour_means(rows, {"price": "price"})
    joined = post_hour_means(posts).join(m, "hour_start", "inner")
    return _with_calendar(joined, [*MEAN_NAMES.values(), "price"])


def tweet_hourly_sentiment(tweets: DataFrame, market: DataFrame) -> DataFrame:
    """Per hour with any market row: the four mean tweet scores (market values unused)."""
    hours = market.select(hour_start("last_updated").alias("hour_start")).where(
        F.col("hour_start").isNotNull()).distinct()
    joined = tweet_hour_means(tweets).join(hours, "hour_start", "left_semi")
    return _with_calendar(joined, list(MEAN_NAMES.values()))


def tweet_hourly_percent(tweets: DataFrame, corrected: bool = False) -> DataFrame:
    """Per hour: neutral, positive and negative shares in percent, and retweets.

    The historical view divides the positive and negative means by the tweet
    count a second time; ``corrected`` uses the sums as for neutral.
    """
    n = F.count(F.lit(1))
    share = F.sum if corrected else F.avg
    agg = tweets.groupBy(hour_start("created_at").alias("hour_start")).agg(
        (F.sum("neu") / n * 100).alias("percent_neutral_score"),
        (share("pos") / n * 100).alias("percent_positive_score"),
        (share("neg") / n * 100).alias("percent_negative_score"),
        F.sum("retweets").alias("number_of_retweets"),
    ).where(F.col("hour_start").isNotNull())
    return _with_calendar(agg, ["percent_neutral_score", "percent_positive_score", "percent_negative_score",
                                "number_of_retweets"])


def distinct_mentions(tweets: DataFrame, hashtags: DataFrame) -> DataFrame:
    """Distinct ``(created_at, hashtag)`` over tweets joined to their hashtags, with tweet counts."""
    joined = tweets.select("tweet_id", "created_at").join(hashtags.select("tweet_id", "hashtag"), "tweet_id")
    return joined.groupBy("created_at", "hashtag").agg(F.count(F.lit(1)).alias("tweets"))


def hashtags_last_hour(tweets: DataFrame, hashtags: DataFrame, as_of: Column) -> DataFrame:
    """Distinct posting times per hashtag in the last hour, counted cumulatively by UTC day.

    All pairs of one hashtag and day share one count.  Pairs are counted per
    (hashtag, day) with a map-side combinable aggregate; the running total
    runs over that small (hashtag, day) table and joins back to the pairs, so
    a hashtag holding most of the hour never sits whole in one task.
    """
    recent = filter_last_hour(tweets.select("tweet_id", "created_at"), "created_at", as_of)
    pairs = recent.join(hashtags.select("tweet_id", "hashtag"), "tweet_id").select(
        "created_at", "hashtag").distinct().withColumn("day", F.to_date("created_at"))
    per_day = pairs.groupBy("hashtag", "day").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("hashtag").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = per_day.select("hashtag", "day", F.sum("n").over(running).alias("count"))
    return pairs.join(cumulative, ["hashtag", "day"]).select(
        F.col("created_at").alias("date_created"), "hashtag", "count")
