"""Readers for raw API responses as they come off the wire (JSON files), before landing.

The landed tables already hold one row per tweet, post, listing response or
candle response; these readers produce the same shapes from response files,
with explicit schemas so no inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One tweet object inside a search response's ``data`` array.
TWEET_OBJECT = (
    "struct<id:string, text:string, created_at:timestamp, author_id:string, source:string, lang:string, "
    "public_metrics:struct<retweet_count:bigint, reply_count:bigint, like_count:bigint, quote_count:bigint>, "
    "geo:struct<place_id:string, coordinates:array<double>>, "
    "entities:struct<hashtags:array<struct<tag:string>>>>"
)
TWEET_RESPONSE = f"data array<{TWEET_OBJECT}>"
POST_RECORD = ("id string, author string, title string, created_utc bigint, subreddit string, score bigint")


def read_tweet_responses(spark: SparkSession, path: str) -> DataFrame:
    """One row per tweet object of every search response file (JSON lines)."""
    responses = spark.read.schema(TWEET_RESPONSE).json(path)
    return responses.select(F.inline("data"))


def read_post_records(spark: SparkSession, path: str) -> DataFrame:
    """Forum posts from JSON-lines files, bound by field name."""
    return spark.read.schema(POST_RECORD).json(path)


def read_listing_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per listing response file: the whole file as one semi-structured value.

    Files may be compressed; Spark picks the codec from the file name.  The
    text ``NULL`` or ``null`` in place of a document gives a null value.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("json_data"), F.col("_metadata.file_path").alias("source_file"))
    text = F.trim(F.col("json_data"))
    return raw.select(
        "source_file",
        F.when(text.isin("NULL", "null"), F.lit(None)).otherwise(F.try_parse_json("json_data")).alias("json_data"),
    )
