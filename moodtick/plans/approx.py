"""Approximate summaries for full-volume use: heavy hitters, distinct counts and medians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.functions.time import hour_start
from moodtick.operators import trends
from moodtick.operators.social import tag_list
from moodtick.plans import warehouse as wh
from moodtick.sources import tables

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_top_hashtags(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent hashtags over every tag occurrence of every landed row."""
    occ = tables.tweets(spark, root).select(F.explode(tag_list("entities")).alias("hashtag"))
    return trends.top_tags(occ, k)


def approx_distinct_tweets_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows and estimated distinct tweet ids per hour of posting."""
    t = tables.tweets(spark, root)
    return t.groupBy(hour_start("created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", DISTINCT_RSD).alias("distinct_tweets"),
    ).where(F.col("hour_start").isNotNull())


def approx_compound_median_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Loaded tweets with a score per hour and an approximate median compound."""
    t = wh.final_tweets(spark, root).where(F.col("compound").isNotNull())
    return t.groupBy(hour_start("created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.percentile_approx("compound", 0.5, PERCENTILE_ACCURACY).alias("median_compound"),
    )
