"""Structured Streaming jobs over the tweet message stream.

* ``forward_raw``: every message forwarded unchanged, without a key.
* ``first_deliveries``: a stateful streaming aggregation per tweet id keeping
  the first delivery (smallest ``received_at``, partition, offset) and the
  number of deliveries, however far apart repeats arrive.
* ``ingest_batch``: the ``foreachBatch`` body of the streaming tweet load.
  Scoring uses window functions, which streams do not allow, so it runs on
  each micro-batch as a batch job.  Every output of micro-batch ``n`` is
  written to partition ``batch_id=n`` of its table with a partition
  overwrite, and tweets are judged against the partitions of earlier
  micro-batches only, so a replayed micro-batch reproduces its own output
  and nothing is appended twice.  A delivery received before the stored one
  takes its place, and the counts of the stored one are taken back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.functions.time import hour_start
from moodtick.operators.rows import first_by
from moodtick.operators.sentiment import with_scores
from moodtick.sources.lake import read_table_or_empty
from moodtick.sources.lexicons import Lexicons
from moodtick.streaming.changelog import write_batch_partition
from moodtick.streaming.messages import invalid_messages, parse_messages, valid_tweets

INGESTED_COLUMNS = ("tweet_id", "text", "created_at", "author_id", "lang", "retweets", "likes", "first_hashtag",
                    "neu", "pos", "neg", "compound")


STORED_SCHEMA = (
    "tweet_id string, text string, created_at timestamp, author_id string, lang string, retweets bigint, likes bigint, "
    "first_hashtag string, neu double, pos double, neg double, compound double, hashtags array<string>, "
    "received_at timestamp, kafka_partition int, kafka_offset bigint, batch_id bigint")
#: What orders the deliveries of a tweet.
DELIVERY = ("received_at", "kafka_partition", "kafka_offset")
_SCORES = ("neu", "pos", "neg", "compound")


def forward_raw(messages: DataFrame) -> DataFrame:
    """The forwarded record of every message: source position, null key, payload unchanged."""
    return messages.select(
        F.col("kafka_partition").alias("source_partition"),
        F.col("kafka_offset").alias("source_offset"),
        F.lit(None).cast("string").alias("key"),
        F.col("payload").alias("value"),
    )


def to_kafka_records(forwarded: DataFrame) -> DataFrame:
    """Forwarded records in the column shape of Spark's Kafka sink (``key``, ``value``)."""
    return forwarded.select("key", "value")


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Per valid tweet id: its first delivery and the number of valid deliveries (update mode)."""
    valid = valid_tweets(messages)
    first = F.min(F.struct("received_at", "kafka_partition", "kafka_offset", "created_at"))
    agg = valid.groupBy("tweet_id").agg(first.alias("first"), F.count(F.lit(1)).alias("deliveries"))
    return agg.select(
        "tweet_id",
        F.col("first.created_at").alias("created_at"),
        F.col("first.received_at").alias("received_at"),
        F.col("first.kafka_partition").alias("kafka_partition"),
        F.col("first.kafka_offset").alias("kafka_offset"),
        "deliveries",
    )


def dedup_within_watermark(messages: DataFrame, delay: str = "26 hours") -> DataFrame:
    """Valid tweets with repeats dropped while they arrive within ``delay`` of each other.

    A bounded-state alternative to ``first_deliveries`` for long-running
    streams: state for an id expires once the watermark passes.  The default
    delay covers a 24-hour fetch lookback plus slack.
    """
    valid = valid_tweets(messages)
    return valid.withWatermark("received_at", delay).dropDuplicatesWithinWatermark(["tweet_id"])


def ingest_batch(batch: DataFrame, batch_id: int, out: str, lex: Lexicons) -> None:
    """Load one micro-batch: quarantine invalid messages, store first deliveries, update hourly counts."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        write_batch_partition(invalid_messages(batch), f"{out}/quarantine", batch_id)
        valid = parse_messages(batch).where(F.col("reason").isNull())
        first = first_by(valid, "tweet_id", [F.col(c) for c in DELIVERY])
        stored = _stored(spark, out).where(F.col("batch_id") < batch_id)
        stored = stored.select("tweet_id", F.struct(*DELIVERY).alias("stored")).groupBy("tweet_id").agg(
            F.min("stored").alias("stored"))
        new = first.join(stored, "tweet_id", "left").where(F.col("stored").isNull() | (F.struct(*DELIVERY) < F.col("stored")))
        scored = with_scores(new.drop("stored"), "text", lex).select(*INGESTED_COLUMNS, "hashtags", *DELIVERY)
        write_batch_partition(scored, f"{out}/tweets", batch_id)
    finally:
        batch.unpersist()
    tweets = _stored(spark, out)
    added = tweets.where(F.col("batch_id") == batch_id)
    replaced = tweets.where(F.col("batch_id") < batch_id).join(added.select("tweet_id"), "tweet_id", "left_semi")
    replaced = first_by(replaced, "tweet_id", [F.col(c) for c in DELIVERY])
    changes = added.withColumn("change", F.lit(1)).unionByName(replaced.withColumn("change", F.lit(-1)))
    changes = changes.withColumn("window_start", hour_start("created_at"))
    hourly = changes.groupBy("window_start").agg(
        F.sum("change").alias("tweets"),
        F.sum(F.when(F.col("compound").isNotNull(), F.col("change"))).alias("scored"),
        *[F.sum(F.col(c) * F.col("change")).alias(f"sum_{c}") for c in _SCORES],
    )
    write_batch_partition(hourly, f"{out}/hourly_increments", batch_id)
    tags = changes.select("window_start", "change", F.explode(F.array_distinct("hashtags")).alias("hashtag"))
    counts = tags.groupBy("window_start", "hashtag").agg(F.sum("change").alias("tweets"))
    write_batch_partition(counts, f"{out}/hashtag_increments", batch_id)


def _stored(spark: SparkSession, out: str) -> DataFrame:
    """Stored deliveries of all micro-batches; a tweet has several where an earlier delivery came later."""
    return read_table_or_empty(spark, f"{out}/tweets", STORED_SCHEMA)


def ingested_tweets(spark: SparkSession, out: str) -> DataFrame:
    """Each tweet as its earliest delivery has it."""
    return first_by(_stored(spark, out), "tweet_id", [F.col(c) for c in DELIVERY]).select(*INGESTED_COLUMNS)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine").drop("batch_id")


def hourly_sentiment(spark: SparkSession, out: str) -> DataFrame:
    """Hourly means of distinct streamed tweets, summed from the per-batch increments."""
    inc = spark.read.parquet(f"{out}/hourly_increments")
    agg = inc.groupBy("window_start").agg(
        F.sum("tweets").alias("tweets"), F.sum("scored").alias("scored"),
        *[F.sum(f"sum_{c}").alias(f"sum_{c}") for c in _SCORES]).where("tweets > 0")
    names = {"neu": "average_neutral_score", "pos": "average_positive_score", "neg": "average_negative_score",
             "compound": "average_compound_score"}
    return agg.select(
        "window_start", F.col("tweets").cast("bigint").alias("tweets"),
        *[F.try_divide(f"sum_{c}", "scored").alias(n) for c, n in names.items()])


def hashtag_counts(spark: SparkSession, out: str) -> DataFrame:
    """Distinct tweets per hashtag per hour of posting, summed from the per-batch increments."""
    inc = spark.read.parquet(f"{out}/hashtag_increments")
    return inc.groupBy("window_start", "hashtag").agg(F.sum("tweets").cast("bigint").alias("tweets")).where("tweets > 0")
