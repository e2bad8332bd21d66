"""Hours that runs missed, as ranges to fetch again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtick.functions.time import hour_start


def missing_hours(covered: DataFrame, keys: list[str], at: str) -> DataFrame:
    """``keys, gap_start, gap_end, hours``: unbroken ranges without a row, between the first and the last covered hour of each key.

    Hours are made distinct first, so a window holds at most the hours of the calendar.
    """
    hours = covered.select(*keys, hour_start(at).alias("hour")).where(F.col("hour").isNotNull()).distinct()
    following = F.lead("hour").over(Window.partitionBy(*keys).orderBy("hour"))
    gaps = hours.select(*keys, (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"), following.alias("gap_end"))
    length = (F.unix_seconds("gap_end") - F.unix_seconds("gap_start")) / 3600
    return gaps.where("gap_start < gap_end").withColumn("hours", length.cast("bigint"))
