"""Prefix sums along a linked list whose elements lie anywhere in a table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick.llm.storage import new_folder, settle

#: Elements left for the last step, which follows the list in one task.
REST = 1 << 15


def _coin(element: str, turn: int) -> Column:
    return F.xxhash64(element, F.lit(turn)) % 2 == 0


def prefix_sums(links: DataFrame, weights: list[str], rest: int = REST) -> DataFrame:
    """``id`` and, under the name of each weight, its sum over all elements before this one in the list.

    ``links`` holds one list: a row ``id, next`` with long ids and integer
    weights for each element, ``next`` null at the end.  In each turn every
    element throws a coin, and one with heads takes in its successor if that has
    tails, so about a quarter of the elements go.  Once ``rest`` are left, one
    task follows the list; the others then get their sums back from the elements
    that took them in.  Work is in proportion to the list, and no element has more
    than one partner in a join.
    """
    folder, turn = new_folder(links.sparkSession, "ranking"), 0
    sums = [f"{w}_before" for w in weights]
    live, taken = settle(links.select("id", "next", *weights), f"{folder}/links"), []
    while live.count() > rest:
        takes = F.col("next").isNotNull() & _coin("id", turn) & ~_coin("next", turn)
        heads = live.where(takes).select(F.col("id").alias("into"), F.col("next").alias("id"), *[
            F.col(w).alias(s) for w, s in zip(weights, sums)])
        step = live.where(~F.coalesce(takes, F.lit(False))).join(heads, "id", "left")
        step = settle(step, f"{folder}/{turn}")
        taken.append(step.where("into is not null").select("id", "into", *sums))
        live = step.select(F.coalesce("into", "id").alias("id"), "next", *[
            (F.col(w) + F.coalesce(s, F.lit(0))).alias(w) for w, s in zip(weights, sums)])
        turn += 1

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = {row["id"]: row for batch in batches for row in batch.to_pylist()}
        at = next(iter(rows.keys() - {row["next"] for row in rows.values()}), None)
        before, out = [0] * len(weights), []
        while at is not None:
            out.append((at, *before))
            before = [b + rows[at][w] for b, w in zip(before, weights)]
            at = rows[at]["next"]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["id", *sums])

    schema = ", ".join(f"{c} long" for c in ["id", *sums])
    ranked = settle(live.repartition(1).mapInArrow(follow, schema), f"{folder}/rest")
    for turn, gone in reversed(list(enumerate(taken))):
        known = ranked.select(F.col("id").alias("into"), *[F.col(s).alias(f"{s}_into") for s in sums])
        back = gone.join(known, "into").select("id", *[(F.col(s) + F.col(f"{s}_into")).alias(s) for s in sums])
        ranked = settle(ranked.union(back), f"{folder}/ranked-{turn}")
    return ranked.select("id", *[F.col(s).alias(w) for s, w in zip(sums, weights)])
