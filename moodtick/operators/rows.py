"""Row selection helpers shared by the warehouse operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: list[str] | str, order: list[Column | str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (ascending, nulls first).

    Runs as a ``min_by`` aggregate, so repeated keys are combined map-side
    before the shuffle and a hot key never lands whole in one task.
    """
    keys = [keys] if isinstance(keys, str) else keys
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in keys])
    found = df.groupBy(*keys).agg(F.min_by(row, F.struct(*order)).alias("__row"))
    # Keys come from the grouping, so that later joins and groupings by them need no shuffle of their own.
    return found.select(*[F.col(f"`{c}`" if c in keys else f"__row.`{c}`").alias(c) for c in df.columns])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def descending_long(c: Column | str) -> Column:
    """Sort key ordering an integer column descending inside ``first_by``; nulls last."""
    return F.coalesce(-_col(c).cast("bigint"), F.lit(2**63 - 1))


def descending_time(c: Column | str) -> Column:
    """Sort key ordering a timestamp descending inside ``first_by``; nulls last."""
    return F.coalesce(-F.unix_micros(_col(c)), F.lit(2**63 - 1))
