"""Incremental differences by key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def new_rows(staged: DataFrame, final: DataFrame, key: str) -> DataFrame:
    """Staged rows whose key is not in ``final``: a key difference, so repeats in the batch stay.

    A left anti-join: unlike ``NOT IN``, a NULL key in ``final`` rejects
    nothing, and the final side is shuffled rather than broadcast.
    """
    keys = final.select(key).where(final[key].isNotNull()).distinct()
    return staged.join(keys, key, "left_anti")
