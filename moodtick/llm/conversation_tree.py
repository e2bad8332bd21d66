"""The tree of shared beginnings of conversations, with what caching each beginning would save.

Every distinct sequence of first turns is a node.  An Euler tour enters and leaves
each node once; its arcs are ranked as a linked list, and the sums of leaves and
savings between a node's two arcs are those of its subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtick.llm.list_ranking import REST, prefix_sums
from moodtick.llm.storage import new_folder, settle

U = np.uint64
#: Two odd multipliers of the fingerprints of prefixes, modulo 2**64.
FACTORS = (U(0x9E3779B97F4A7C15), U(0xC2B2AE3D27D4EB4F))
#: Conversation ids of one block, so that no window or list holds more than that many children or members.
BLOCK = 1 << 16


class Tree(NamedTuple):
    """``nodes`` and, for each conversation, the node at which it ends."""

    nodes: DataFrame
    ends: DataFrame


def _carried(rows: DataFrame) -> dict[tuple[int, int], tuple[int, int, int]]:
    """Turns and fingerprints that earlier parts hold of a conversation that goes on in another part.

    Parts are ranges in order, so at most one conversation crosses each border
    between two of them: the driver gets two rows a part at most.
    """
    last = F.max_by(F.struct("depth", "a", "b"), "depth").alias("last")
    crossing = rows.groupBy("part").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"))
    crossing = crossing.select(F.explode(F.array("first", "last")).alias("conv_id"), "part").distinct()
    crossing = crossing.groupBy("conv_id").agg(F.count("*").alias("parts")).where("parts > 1")
    totals = rows.join(F.broadcast(crossing), "conv_id").groupBy("conv_id", "part").agg(last).orderBy("conv_id", "part").collect()
    carried, conversation, depth, sums = {}, None, 0, [0, 0]
    for row in totals:
        if row.conv_id != conversation:
            conversation, depth, sums = row.conv_id, 0, [0, 0]
        carried[row.conv_id, row.part] = (depth, *sums)
        sums = [(s + pow(int(f), depth, 2**64) * (x % 2**64)) % 2**64 for s, f, x in zip(sums, FACTORS, (row.last.a, row.last.b))]
        depth += row.last.depth
    return carried


def prefixes(turns: DataFrame, folder: str) -> DataFrame:
    """``conv_id, depth, a, b, chars``: a 128-bit fingerprint of the first turns of each conversation, up to each turn.

    Turns are sorted over all tasks, so a very long conversation is spread too.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.left(text, F.lit(64)).alias("start"),
        F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"), F.length(text).cast("long").alias("chars"))
    order = ["conv_id", "turn", "role", "start", "x"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "x", "y", "chars", F.spark_partition_id().alias("part"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the turns of each conversation in this part, and sum hashes times powers of a factor."""
        before, done, sums, powers = None, 0, [U(0), U(0)], [np.ones(1, U), np.ones(1, U)]
        for batch in batches:
            if not len(batch):
                continue
            own = batch.column("conv_id").to_numpy()
            starts = np.flatnonzero(np.concatenate([[own[0] != before], own[1:] != own[:-1]]))
            sizes = np.diff(np.concatenate([[0], starts, [len(own)]]))
            if own[0] != before:
                done, sums = 0, [U(0), U(0)]
            depth = np.arange(1, len(own) + 1) - np.repeat(np.concatenate([[-done], starts]), sizes)
            columns = []
            for k, name in enumerate("xy"):
                if depth.max() >= len(powers[k]):
                    powers[k] = np.concatenate([[U(1)], np.multiply.accumulate(np.full(2 * depth.max(), FACTORS[k]))])
                total = np.cumsum(batch.column(name).to_numpy().view(U) * powers[k][depth])
                base = np.concatenate([[U(0) - sums[k]], np.concatenate([[U(0)], total])[starts]])
                columns.append(total - np.repeat(base, sizes))
            before, done, sums = own[-1], int(depth[-1]), [c[-1] for c in columns]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("part"), pa.array(depth), *(pa.array(c.view(np.int64)) for c in columns),
                 batch.column("chars")], ["conv_id", "part", "depth", "a", "b", "chars"])

    rows = settle(rows.mapInArrow(number, "conv_id long, part int, depth long, a long, b long, chars long"), f"{folder}/turns")
    carried = _carried(rows)

    def lift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add what earlier parts hold."""
        for batch in batches:
            own, part, depth = (batch.column(c).to_numpy() for c in ("conv_id", "part", "depth"))
            depth, sums = depth.copy(), [batch.column(c).to_numpy().view(U).copy() for c in "ab"]
            for (conversation, at), (turns_before, *held) in carried.items():
                if turns_before and len(mine := np.flatnonzero((own == conversation) & (part == at))):
                    depth[mine] += turns_before
                    for k in range(2):
                        sums[k][mine] = sums[k][mine] * U(pow(int(FACTORS[k]), turns_before, 2**64)) + U(held[k])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(depth), *(pa.array(s.view(np.int64)) for s in sums), batch.column("chars")],
                ["conv_id", "depth", "a", "b", "chars"])

    return rows.mapInArrow(lift, "conv_id long, depth long, a long, b long, chars long")


def _siblings(nodes: DataFrame) -> DataFrame:
    """``id, sibling``: the next child of the same parent, in order of ``conv_id``, in blocks of bounded size."""
    block = F.floor(F.col("conv_id") / BLOCK).alias("block")
    children = nodes.where("parent is not null").select("id", "parent", "conv_id", block)
    blocks = children.groupBy("parent", "block").agg(F.min_by("id", "conv_id").alias("first"))
    blocks = blocks.select("parent", "block", F.lead("first").over(Window.partitionBy("parent").orderBy("block")).alias("following"))
    inside = F.lead("id").over(Window.partitionBy("parent", "block").orderBy("conv_id"))
    return children.withColumn("inside", inside).join(blocks, ["parent", "block"]).select(
        "id", F.coalesce("inside", "following").alias("sibling"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, rest: int = REST) -> Tree:
    """Nodes of the tree of all conversations' first turns, and where conversations end.

    ``turns`` has ``conv_id, turn, role, text``; ``turn`` is of any type that
    sorts.  Turns are equal if role and text are; a null role or text is an empty
    one.  Null turns come first, and turns of one number are ordered by role and
    text.  ``conversations`` may name more ``conv_id``, of conversations without
    turns.  Rows without a ``conv_id`` are ignored, and so are other columns.
    Without any conversation there is no node.

    ``nodes``: ``conv_id`` (the smallest conversation that begins so), ``depth``
    (turns, 0 at the root), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_chars`` of the whole subtree, where a node saves the
    length of its last text for each conversation but the first, and ``enter`` and
    ``leave``, its places in the tour.  ``ends``: ``conv_id, depth, member``.
    """
    folder = new_folder(turns.sparkSession, "conversations")
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = known.where("conv_id is not null").distinct().select(
        F.col("conv_id").cast("long"), *[F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "chars")])
    rows = settle(prefixes(turns, folder).union(roots), f"{folder}/prefixes")

    groups = rows.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"))
    groups = settle(groups.withColumn("id", F.monotonically_increasing_id()), f"{folder}/groups")
    # The smallest conversation of a node has its parent's fingerprint too.
    above = rows.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"))
    parents = groups.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"),
                            F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = groups.join(above, ["conv_id", "depth"], "left").join(parents, ["depth", "pa", "pb"], "left")
    nodes = settle(nodes.select("id", "conv_id", "depth", "a", "b", "parent", "parent_conv_id", "n_convs",
                                ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")), f"{folder}/nodes")

    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
        F.count("*").alias("n_children"), F.min_by("id", "conv_id").alias("child"))
    nodes = nodes.join(below, "id", "left").join(_siblings(nodes), "id", "left")
    nodes = settle(nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0))), f"{folder}/linked")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    enter = nodes.select((F.col("id") * 2).alias("id"), F.coalesce(F.col("child") * 2, F.col("id") * 2 + 1).alias("next"),
                         one.alias("place"), (F.col("n_children") == 0).cast("long").alias("leaves"), "saved")
    leave = nodes.select((F.col("id") * 2 + 1).alias("id"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"),
                         one.alias("place"), none.alias("leaves"), none.alias("saved"))
    sums = prefix_sums(enter.union(leave), ["place", "leaves", "saved"], rest)
    spans = sums.groupBy(F.shiftright("id", 1).alias("id")).agg(
        F.min("place").alias("enter"), F.max("place").alias("leave"),
        (F.max("leaves") - F.min("leaves")).alias("n_leaves"), (F.max("saved") - F.min("saved")).alias("saved_chars"))

    tips = rows.groupBy(F.col("conv_id").alias("member")).agg(F.max(F.struct("depth", "a", "b")).alias("tip")).select("member", "tip.*")
    ends = tips.join(nodes.select("conv_id", "depth", "a", "b"), ["depth", "a", "b"]).select("conv_id", "depth", "member")
    return Tree(nodes.join(spans, "id").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                               "saved_chars", "enter", "leave"), ends)


def ends_digest(ends: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256`` of each node at which conversations end.

    The SHA-256 is that of their ids in ascending order, with commas between
    them.  Ids are joined in blocks first; the text of one node's ids comes
    together in one task, as such a digest needs.
    """
    parts = ends.groupBy("conv_id", "depth", F.floor(F.col("member") / BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("member")).cast("array<string>"), ",").alias("ids"))
    joined = F.transform(F.array_sort(F.collect_list(F.struct("block", "ids"))), lambda p: p["ids"])
    return parts.groupBy("conv_id", "depth").agg(F.sha2(F.array_join(joined, ","), 256).alias("ends_sha256"))
