"""Words that tell two groups of texts apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def term_odds(texts: DataFrame, terms: str, rising: str) -> DataFrame:
    """``term, rise_tweets, fall_tweets, log_odds, z_score`` of each term, by how many texts of either group hold it.

    ``terms`` is an array column and ``rising`` a boolean one.  Half a text is
    added to each count, so that no odds are infinite.  Counts are combined before
    their shuffle, and common terms do not gather in one task.
    """
    count = lambda rows, name: F.count(F.when(rows, 1)).alias(name)
    found = texts.select(F.explode(F.array_distinct(terms)).alias("term"), F.col(rising).alias("rising"))
    found = found.groupBy("term").agg(count(F.col("rising"), "rise_tweets"), count(~F.col("rising"), "fall_tweets"))
    totals = texts.agg(F.struct(count(F.col(rising), "rises"), count(~F.col(rising), "falls"))).scalar()
    a, c = F.col("rise_tweets") + 0.5, F.col("fall_tweets") + 0.5
    b, d = totals["rises"] - F.col("rise_tweets") + 0.5, totals["falls"] - F.col("fall_tweets") + 0.5
    odds = F.ln(a * d / (b * c))
    return found.select("term", "rise_tweets", "fall_tweets", F.round(odds, 6).alias("log_odds"),
                        F.round(odds / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d), 6).alias("z_score"))
