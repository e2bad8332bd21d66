"""Joins of events with the nearest quote in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtick.functions.time import hour_start


def join_nearest(events: DataFrame, quotes: DataFrame, key: str, at: str, name: str, *, before: bool) -> DataFrame:
    """Add ``name``, a struct of ``quoted_at`` and ``price``: the nearest quote of the event's key, or null.

    ``before`` takes the latest quote at or before ``at``, otherwise the earliest at
    or after it.  ``quotes`` has ``key, quoted_at, price`` with one row for each key
    and time.

    Events join the quotes of their own hour by equality, and each hour carries
    the nearest quote beyond it.  So events are never sorted by key, and adaptive
    execution can split those of a very common one.  Only hours are: a key has at
    most as many as the calendar.
    """
    event_hour = hour_start(at)
    own = quotes.groupBy(key, hour_start("quoted_at").alias("_hour")).agg(F.sort_array(F.collect_list(F.struct("quoted_at", "price"))).alias("_own"))
    hours = events.select(key, event_hour.alias("_hour")).where(F.col("_hour").isNotNull()).distinct()
    order = F.asc("_hour") if before else F.desc("_hour")
    nearer = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    edge = F.element_at("_own", -1 if before else 1)
    hours = hours.join(own, [key, "_hour"], "full_outer").withColumn("_beyond", F.last(edge, ignorenulls=True).over(nearer))
    joined = events.withColumn("_hour", event_hour).join(hours, [key, "_hour"], "left")
    fitting = F.filter("_own", lambda q: q.quoted_at <= F.col(at) if before else q.quoted_at >= F.col(at))
    found = F.coalesce(F.try_element_at(fitting, F.lit(-1 if before else 1)), "_beyond")
    return joined.select(*events.columns, found.alias(name))
