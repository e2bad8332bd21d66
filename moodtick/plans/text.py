"""Text jobs: lexicon parsing, cleaning, scoring and the token table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.functions.text import clean_text
from moodtick.operators import sentiment
from moodtick.operators.social import first_landed_any
from moodtick.plans import warehouse as wh
from moodtick.sources import lexicons as lexicon_source
from moodtick.sources import tables


def read_word_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Token and valence of every distinct lexicon token, the last line winning."""
    return lexicon_source.read_word_lexicon(spark, root)


def read_emoji_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Emoji, description and code-point count of every distinct key, the last line winning."""
    return lexicon_source.read_emoji_lexicon(spark, root)


def clean_tweet_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct tweet text beside its cleaned form."""
    texts = sentiment.distinct_texts(tables.tweets(spark, root))
    return texts.select("text", clean_text("text").alias("clean_text"))


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """neg, neu, pos and compound of every distinct tweet text."""
    scores = sentiment.score_texts(tables.tweets(spark, root), wh.lexicons(spark, root))
    return scores.select("text", "neg", "neu", "pos", "compound")


def token_valences(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every distinct tweet text with its valence in context."""
    return sentiment.token_valences(tables.tweets(spark, root), wh.lexicons(spark, root))


def document_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean sentence compound of each tweet's first-landed text."""
    docs = first_landed_any(tables.tweets(spark, root)).where(
        F.col("text").isNotNull() & (F.col("text") != ""))
    out = sentiment.document_sentiment(docs, "id", "text", wh.lexicons(spark, root))
    return out.select(F.col("id").alias("tweet_id"), "sentences", "compound")


def tag_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean compound of each tweet's distinct hashtags, each scored on its own."""
    tags = wh.all_hashtags(spark, root)
    return sentiment.tag_sentiment(tags, "tweet_id", "hashtag", wh.lexicons(spark, root))
