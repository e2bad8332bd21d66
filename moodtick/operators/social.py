"""Tweets and forum posts: staging, first-landed selection, hashtags and fetch filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick.functions.text import clean_text
from moodtick.functions.time import epoch_seconds_to_ts
from moodtick.operators.rows import first_by
from moodtick.operators.sentiment import with_scores
from moodtick.sources.lexicons import Lexicons

STAGED_TWEET_COLUMNS = (
    "tweet_id", "text", "clean_text", "created_at", "source", "language", "retweets", "replies", "likes",
    "quote_count", "neu", "pos", "neg", "compound", "location", "latitude", "longitude", "hashtags",
)

FINAL_TWEET_COLUMNS = (
    "tweet_id", "text", "created_at", "source", "language", "retweets", "replies", "likes", "quote_count",
    "neu", "pos", "neg", "compound", "location", "latitude", "longitude",
)

STAGED_POST_COLUMNS = ("reddit_post_id", "created_utc", "author", "title", "neu", "pos", "neg", "compound")

FINAL_POST_COLUMNS = (
    "reddit_post_id", "created_utc", "post_author", "title",
    "neutral_score", "negative_score", "positive_score", "compound",
)


def tag_list(entities: Column | str = "entities") -> Column:
    """Tags of a tweet as an array of strings in text order (null when none)."""
    e = F.col(entities) if isinstance(entities, str) else entities
    return F.filter(F.transform(e["hashtags"], lambda h: h["tag"]), lambda t: t.isNotNull())


def first_hashtag(entities: Column | str = "entities") -> Column:
    """The first tag as typed, null when entities or hashtags is null or empty."""
    e = F.col(entities) if isinstance(entities, str) else entities
    return F.get(e["hashtags"], 0)["tag"]


def geo_columns(geo: Column | str = "geo", lon_first: bool = False) -> list[Column]:
    """``location`` (geo as JSON), ``latitude`` and ``longitude``.

    By default element 0 of the coordinates is called latitude and element 1
    longitude, the warehouse's historical order; ``lon_first`` swaps them to
    follow GeoJSON.
    """
    g = F.col(geo) if isinstance(geo, str) else geo
    coords = g["coordinates"]
    a, b = F.get(coords, 0), F.get(coords, 1)
    lat, lon = (b, a) if lon_first else (a, b)
    return [
        F.when(g.isNotNull(), F.to_json(g)).alias("location"),
        lat.alias("latitude"),
        lon.alias("longitude"),
    ]


def _tweet_fields(raw: DataFrame) -> list[Column]:
    pm = F.col("public_metrics")
    return [
        F.col("id").alias("tweet_id"),
        F.col("text"),
        clean_text("text").alias("clean_text"),
        F.col("created_at"),
        F.col("source"),
        F.col("lang").alias("language"),
        pm["retweet_count"].alias("retweets"),
        pm["reply_count"].alias("replies"),
        pm["like_count"].alias("likes"),
        pm["quote_count"].alias("quote_count"),
        *geo_columns("geo"),
        first_hashtag("entities").alias("hashtags"),
        F.col("fetched_at"),
    ]


def stage_tweets(raw: DataFrame, lex: Lexicons) -> DataFrame:
    """The staging shape of every landed tweet row: 18 columns plus ``fetched_at``.

    Scores are those of the raw text; rows are neither deduplicated nor validated.
    """
    # Landed files can hold all their rows in a few row groups, so rows are dealt to more tasks before the costly part.
    rows = raw.repartition("id", "fetched_at")
    staged = with_scores(rows.select(*_tweet_fields(rows)), "text", lex)
    return staged.select(*STAGED_TWEET_COLUMNS, "fetched_at")


def valid_tweet(df: DataFrame) -> Column:
    """Not-null rules of the tweet tables on raw columns."""
    return F.col("id").isNotNull() & F.col("text").isNotNull() & F.col("source").isNotNull() & F.col(
        "public_metrics").isNotNull() & F.col("created_at").isNotNull()


# Raw columns the final tweets table is built from.
FINAL_SOURCE_COLUMNS = ("id", "text", "created_at", "source", "lang", "public_metrics", "geo", "fetched_at")


def first_landed_tweets(raw: DataFrame, columns: tuple[str, ...] = FINAL_SOURCE_COLUMNS) -> DataFrame:
    """Each valid tweet id's first-landed row: earliest fetch, then smallest text and retweet count.

    Only ``columns`` (plus the id) are carried through the aggregate.
    """
    valid = raw.where(valid_tweet(raw))
    keep = list(dict.fromkeys(["id", *columns]))
    slim = valid.select(*dict.fromkeys([*keep, "fetched_at", "text"]), F.col("public_metrics.retweet_count").alias("__retweets"))
    return first_by(slim, "id", ["fetched_at", "text", "__retweets"]).select(*keep)


def final_tweets_from_rows(rows: DataFrame, lex: Lexicons) -> DataFrame:
    """Final tweet shape of already selected rows: clean text, metrics, scores and geo."""
    if "entities" not in rows.columns:
        rows = rows.withColumn("entities", F.lit(None).cast("struct<hashtags:array<struct<tag:string>>>"))
    staged = with_scores(rows.select(*_tweet_fields(rows)), "text", lex)
    return staged.withColumn("text", F.col("clean_text")).select(*FINAL_TWEET_COLUMNS)


def final_tweets(raw: DataFrame, lex: Lexicons) -> DataFrame:
    """The final tweets table a run-by-run load arrives at: one scored row per valid id."""
    return final_tweets_from_rows(first_landed_tweets(raw), lex)


def first_landed_any(raw: DataFrame) -> DataFrame:
    """Each id's first-landed row among all landed rows (valid or not)."""
    slim = raw.select("id", "fetched_at", "text", "entities")
    return first_by(slim, "id", ["fetched_at", F.col("text").isNull(), "text"])


def tweet_hashtags(raw: DataFrame, all_tags: bool = False) -> DataFrame:
    """Tweet-to-hashtag bridge from each id's first-landed row.

    By default only the first tag is kept (``tweet_id, hashtag``).  With
    ``all_tags`` every distinct tag is kept with the 1-based position of its
    first occurrence (``tweet_id, hashtag, position``).  Tags keep their case.
    """
    first = first_landed_any(raw)
    if not all_tags:
        return first.select(F.col("id").alias("tweet_id"), first_hashtag("entities").alias("hashtag")).where(
            F.col("hashtag").isNotNull())
    tags = first.select(F.col("id").alias("tweet_id"), tag_list("entities").alias("tags"))
    exploded = tags.select("tweet_id", "tags", F.explode(F.array_distinct("tags")).alias("hashtag"))
    return exploded.select(
        "tweet_id", "hashtag", F.array_position("tags", F.col("hashtag")).cast("int").alias("position"))


def row_hashtags(raw: DataFrame) -> DataFrame:
    """``tweet_id, hashtag, fetched_at`` for every landed row that has a first tag."""
    return raw.select(
        F.col("id").alias("tweet_id"), first_hashtag("entities").alias("hashtag"), "fetched_at"
    ).where(F.col("hashtag").isNotNull())


def filter_topic(raw: DataFrame, currency: str = "bitcoin", symbol: str = "BTC") -> DataFrame:
    """Rows tagged with the currency name or its symbol, ignoring case; ``matched`` is the first such tag."""
    wanted = [currency.lower(), symbol.lower()]
    tags = tag_list("entities")
    matches = F.filter(tags, lambda t: F.lower(t).isin(wanted))
    return raw.select(
        F.col("id").alias("tweet_id"), "created_at", "fetched_at", F.get(matches, 0).alias("matched")
    ).where(F.col("matched").isNotNull())


def stage_posts(raw: DataFrame, lex: Lexicons) -> DataFrame:
    """Staging shape of every landed post row, bound by name; title scores appended."""
    rows = raw.repartition("id", "fetched_at").select(
        F.col("id").alias("reddit_post_id"),
        epoch_seconds_to_ts("created_utc").alias("created_utc"),
        "author", "title", "fetched_at",
    )
    return with_scores(rows, "title", lex).select(*STAGED_POST_COLUMNS, "fetched_at")


def valid_post(df: DataFrame) -> Column:
    return (F.col("id").isNotNull() & F.col("author").isNotNull() & F.col("title").isNotNull()
            & F.col("created_utc").isNotNull())


def first_landed_posts(raw: DataFrame) -> DataFrame:
    valid = raw.where(valid_post(raw))
    return first_by(valid, "id", ["fetched_at", "title", "score"])


def final_posts_from_rows(rows: DataFrame, lex: Lexicons) -> DataFrame:
    staged = rows.select(
        F.col("id").alias("reddit_post_id"),
        epoch_seconds_to_ts("created_utc").alias("created_utc"),
        F.col("author").alias("post_author"),
        "title",
    )
    names = {"neu": "neutral_score", "neg": "negative_score", "pos": "positive_score"}
    return with_scores(staged, "title", lex, names).select(*FINAL_POST_COLUMNS)


def final_posts(raw: DataFrame, lex: Lexicons) -> DataFrame:
    """The final posts table a run-by-run load arrives at: one scored row per valid id."""
    return final_posts_from_rows(first_landed_posts(raw), lex)


def filter_forum(posts: DataFrame, forum: str, after_epoch: Column) -> DataFrame:
    """Rows of one forum (case-insensitive, untrimmed) created strictly after a cutoff (epoch seconds)."""
    return posts.where((F.lower("subreddit") == forum.lower()) & (F.col("created_utc") > after_epoch))


def filter_min_score(posts: DataFrame, n: int = 2) -> DataFrame:
    """Rows whose vote score at fetch time is strictly above ``n``."""
    return posts.where(F.col("score") > n)


def filter_last_hour(df: DataFrame, ts: str, as_of: Column, hours: int = 1) -> DataFrame:
    """Rows with ``ts >= as_of - hours``: inclusive and without an upper bound."""
    return df.where(F.col(ts) >= as_of - F.make_dt_interval(F.lit(0), F.lit(hours)))
