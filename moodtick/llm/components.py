"""Connected components of links between documents or vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.llm.storage import new_folder, settle


class Forest:
    """Components among n numbered items of one task, kept as each item's smallest known peer."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Fewest links with the same components: every item but the smallest, with the smallest."""
        item = np.flatnonzero(self.root != np.arange(len(self.root)))
        return item, self.root[item]


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every linked node that isn't the smallest of its component.

    ``component`` is the smallest node reachable.  Rounds of two steps hang each
    node's neighbours on the smallest of them, first the larger neighbours and
    then the smaller ones, until the links form stars; the number of rounds grows
    with the logarithm of the longest path.  Minima are combined before the
    shuffle, and joined from a written table, so that Spark can split the rows of
    a node with very many links.  Null ends and self-links are ignored.
    """
    folder = new_folder(links.sparkSession, "components")
    u, v = F.col(a), F.col(b)
    edges = links.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct()
    edges, before, step = settle(edges, f"{folder}/links"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before, step = state, step + 1
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        least = settle(least, f"{folder}/{step}-larger-least")
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = settle(larger, f"{folder}/{step}-larger")
        least = settle(larger.groupBy("u").agg(F.min("v").alias("m")), f"{folder}/{step}-smaller-least")
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = settle(smaller.union(least).distinct(), f"{folder}/{step}-smaller")
