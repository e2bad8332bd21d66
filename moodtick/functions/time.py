"""Column expressions over time: calendar parts, epochs and lookbacks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC calendar hour holding ``ts``."""
    return F.date_trunc("hour", _col(ts))


def calendar_parts(ts: Column | str, prefix: str = "") -> list[Column]:
    """year, month, day and hour of a timestamp, as four integer columns."""
    t = _col(ts)
    return [
        F.year(t).alias(f"{prefix}year"),
        F.month(t).alias(f"{prefix}month"),
        F.dayofmonth(t).alias(f"{prefix}day"),
        F.hour(t).alias(f"{prefix}hour"),
    ]


def epoch_seconds_to_ts(c: Column | str) -> Column:
    return F.timestamp_seconds(_col(c))


def epoch_millis_to_ts(c: Column | str) -> Column:
    return F.timestamp_millis(_col(c).cast("long"))


def lookback(as_of: Column, hours: int = 0, days: int = 0) -> Column:
    """``as_of`` minus a fixed interval."""
    return as_of - F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(0), F.lit(0))


def lake_key(dataset: str, ts: Column | str, ext: str) -> Column:
    """``dataset/Y/M/D/H.ext`` with no zero padding, the landing file name of a run."""
    t = _col(ts)
    return F.format_string(f"{dataset}/%d/%d/%d/%d.{ext}", F.year(t), F.month(t), F.dayofmonth(t), F.hour(t))
