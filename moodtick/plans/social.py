"""Social jobs: fetch filters, staging, hashtag bridges, incremental differences and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.functions.text import clean_text
from moodtick.functions.time import hour_start
from moodtick.operators import engagement, incremental, search, social, trends
from moodtick.operators.rows import descending_long, descending_time, first_by
from moodtick.plans import warehouse as wh
from moodtick.session import new_work_dir
from moodtick.sources import tables


def filter_topic(spark: SparkSession, root: str, currency: str = "bitcoin", symbol: str = "BTC") -> DataFrame:
    """Landed tweet rows tagged with the currency or its symbol, ignoring case."""
    return social.filter_topic(tables.tweets(spark, root), currency, symbol)


def filter_forum(spark: SparkSession, root: str, forum: str = "CoinChatter", hours: int = 24) -> DataFrame:
    """Post rows of one forum created in the lookback before the newest post."""
    posts = tables.forum_posts(spark, root)
    after = posts.agg(F.max("created_utc") - hours * 3600).scalar()
    return social.filter_forum(posts, forum, after).select("id", "subreddit", "created_utc", "fetched_at")


def filter_min_score(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Post rows whose score at fetch time is strictly above ``n``."""
    return social.filter_min_score(tables.forum_posts(spark, root), n).select("id", "score", "fetched_at")


def filter_last_hour(spark: SparkSession, root: str) -> DataFrame:
    """Loaded tweets posted at or after one hour before the newest loaded tweet."""
    loaded = social.first_landed_tweets(tables.tweets(spark, root), ("created_at",)).select(
        F.col("id").alias("tweet_id"), "created_at")
    as_of = loaded.agg(F.max("created_at")).scalar()
    return social.filter_last_hour(loaded, "created_at", as_of)


def stage_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Every landed tweet row in the staging shape, scored on its raw text."""
    return social.stage_tweets(tables.tweets(spark, root), wh.lexicons(spark, root))


def stage_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every landed post row in the staging shape, scored on its raw title."""
    return social.stage_posts(tables.forum_posts(spark, root), wh.lexicons(spark, root))


def tweet_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """First hashtag of each tweet's first-landed row."""
    return wh.first_hashtags(spark, root)


def tweet_hashtags_all(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct hashtag of each tweet's first-landed row, with its first position."""
    return wh.all_hashtags(spark, root)


def latest_tweets(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` newest distinct tweets (ties by numeric id, descending)."""
    raw = tables.tweets(spark, root).select("id", "fetched_at", "text", "created_at")
    first = first_by(raw, "id", ["fetched_at", F.col("text").isNull(), "text"])
    return first.orderBy(F.col("created_at").desc(), F.col("id").cast("decimal(20,0)").desc()).limit(n).select(
        F.col("id").alias("tweet_id"), "created_at", "text")


def latest_posts(spark: SparkSession, root: str, forum: str = "CoinChatter", n: int = 100,
                 hours: int = 24) -> DataFrame:
    """The ``n`` newest distinct posts of one forum in the lookback, each from its latest fetch."""
    posts = tables.forum_posts(spark, root)
    after = posts.agg(F.max("created_utc") - hours * 3600).scalar()
    candidates = social.filter_forum(posts, forum, after)
    latest = first_by(candidates, "id", [descending_time("fetched_at"), descending_long("score")])
    return latest.orderBy(F.col("created_utc").desc(), F.col("id").asc()).limit(n).select(
        F.col("id").alias("reddit_post_id"), "author", "title",
        F.timestamp_seconds("created_utc").alias("created_utc"), "score")


def _latest_run(raw: DataFrame):
    """The latest run hour, as a scalar subquery evaluated inside the plan."""
    return raw.agg(F.max(hour_start("fetched_at"))).scalar()


def new_tweet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the latest run whose id no earlier run loaded (a key difference; repeats kept)."""
    raw = tables.tweets(spark, root)
    run = _latest_run(raw)
    earlier = social.first_landed_tweets(raw.where(hour_start("fetched_at") < run), ()).select("id")
    staged = raw.where(hour_start("fetched_at") == run)
    fresh = incremental.new_rows(staged, earlier, "id")
    return fresh.select(F.col("id").alias("tweet_id"), "text", "fetched_at",
                        F.col("public_metrics.retweet_count").alias("retweets"))


def new_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag rows of the latest run whose tweet id has no earlier hashtag row."""
    raw = tables.tweets(spark, root)
    run = _latest_run(raw)
    earlier = social.tweet_hashtags(raw.where(hour_start("fetched_at") < run))
    staged = social.row_hashtags(raw.where(hour_start("fetched_at") == run))
    return incremental.new_rows(staged, earlier, "tweet_id").select("tweet_id", "hashtag")


def hashtag_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Each used hashtag mapped to the best-ranked listed coin whose symbol or name it spells."""
    return trends.hashtag_symbols(wh.all_hashtags(spark, root), wh.final_market(spark, root))


def top_hashtags_per_day(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` hashtags carried by the most loaded tweets each UTC day."""
    loaded = social.first_landed_tweets(tables.tweets(spark, root), ("created_at",)).select(
        F.col("id").alias("tweet_id"), "created_at")
    return trends.top_hashtags_per_day(loaded, wh.all_hashtags(spark, root), k)


def top_coins_by_mentions_daily(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` coin symbols mentioned by the most loaded tweets each UTC day."""
    mentions, _ = wh.coin_mentions(spark, root)
    return trends.top_symbols_per_day(mentions, k)


def symbol_mention_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per coin and hour: tweets whose hashtags name the coin, their mean compound and the coin's mean price."""
    return trends.symbol_hour_sentiment(*wh.coin_mentions(spark, root))


def sentiment_facts(spark: SparkSession, root: str) -> DataFrame:
    """Loaded tweets and posts in one sentiment fact shape, tagged by network."""
    lex = wh.lexicons(spark, root)
    t = wh.final_tweets(spark, root, lex).select(
        F.lit("twitter").alias("network"), F.col("tweet_id").alias("post_id"), F.col("created_at").alias("date"),
        F.col("text").alias("title"), "neu", "neg", "pos", "compound")
    p = wh.final_posts(spark, root, lex).select(
        F.lit("forum").alias("network"), F.col("reddit_post_id").alias("post_id"),
        F.col("created_utc").alias("date"), "title",
        F.col("neutral_score").alias("neu"), F.col("negative_score").alias("neg"),
        F.col("positive_score").alias("pos"), "compound")
    return t.unionByName(p)


def update_engagement(spark: SparkSession, root: str, steps: int = 3) -> DataFrame:
    """The newest counts of every loaded tweet and post, with each network's runs applied in ``steps`` groups."""
    path = new_work_dir(spark, "engagement")
    fetches = engagement.tweet_fetches(tables.tweets(spark, root)).union(engagement.post_fetches(tables.forum_posts(spark, root)))
    first, last = fetches.agg(F.min(F.unix_seconds("fetched_at")), F.max(F.unix_seconds("fetched_at"))).first()
    width = (last - first) // steps // 3600 + 1 if first is not None else 1
    group = F.floor((F.unix_seconds("fetched_at") - F.lit(first)) / (width * 3600))
    # The first runs are applied once more at the end, as a replay would.
    for step in (*range(steps), 0):
        engagement.apply_fetches(spark, path, fetches.where(group == step))
    return engagement.stored(spark, path).where("loaded").select(
        "network", "post_id", F.size("fetch_times").cast("bigint").alias("fetches"), "last_fetched_at", *engagement.COUNTS)


def search_index(spark: SparkSession, root: str) -> DataFrame:
    """Every term of the loaded tweets and posts with the documents that hold it, from the stored index."""
    t = social.first_landed_tweets(tables.tweets(spark, root), ("text",)).select(
        F.lit("twitter").alias("network"), F.col("id").alias("post_id"), clean_text("text").alias("title"))
    p = social.first_landed_posts(tables.forum_posts(spark, root)).select(F.lit("forum").alias("network"), F.col("id").alias("post_id"), "title")
    path = new_work_dir(spark, "search")
    search.write_index(search.term_postings(t, ["network", "post_id"], "title", p), path)
    return spark.read.parquet(path).drop("part")
