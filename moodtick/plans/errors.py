"""Error report jobs: responses that loaded nothing, kept as tables beside the final ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.operators import errors
from moodtick.session import new_work_dir
from moodtick.sources.tables import read_table


def _report(spark: SparkSession, root: str, source: str, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The errors among the first calls and their retries, written as a table and read back."""
    first, again = (read_table(spark, root, f"{source}_{kind}").withColumn("attempt", F.lit(attempt))
                    for attempt, kind in ((1, "responses"), (2, "retries")))
    folder = new_work_dir(spark, f"{source}-errors")
    find(first.unionByName(again)).write.parquet(folder)
    return spark.read.parquet(folder)


def candle_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Candle responses that hold an error object or can't be read as candles, per pair and run."""
    return _report(spark, root, "candle", errors.candle_errors)


def listing_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Listing responses that loaded no coin, with the reason, per run."""
    return _report(spark, root, "listing", errors.listing_errors)
