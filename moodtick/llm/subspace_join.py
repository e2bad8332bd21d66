"""Near-duplicate vectors by a pigeonhole join over subspaces.

Unit vectors with a cosine of at least c are at most sqrt(2 - 2 c) apart.  After a
rotation that spreads the distance, vectors are cut into blocks of dimensions; in
one block at least, such a pair stays within that block's share of the squared
distance.

Each block is joined by range on its own.  The signs of its first coordinates name
the cell that a vector lives in.  Where two near vectors differ in sign, each
crosses zero on the way to the other, so one of them crosses within half of the
share: vectors visit all cells that they reach with that much.  Visitors and
residents are first compared by one byte for each coordinate; only those that may
be near meet again with their whole vectors, which are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.llm.components import Forest, connected_components
from moodtick.llm.storage import new_folder, settle

BLOCKS = 4
#: Vectors that a cell should hold on average, and residents of a cell compared in one place.
CELL = 256
RESIDENTS = 4096
#: Visitors compared at once, and pairs verified at once.
TILE = 1024
PAIRS = 1 << 14
#: Slack of squared distances, far above rounding and far below any share.
SLACK = 1e-9
#: Steps of a coordinate in the first comparison.
STEPS = 127
PLACE = ["size", "block", "cell", "part"]


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((dimensions, dimensions)))[0]


def block_edges(dimensions: int) -> list[int]:
    """Where blocks begin and end. None is empty, so there are fewer for very short vectors."""
    blocks = min(BLOCKS, dimensions)
    return [dimensions * i // blocks for i in range(blocks + 1)]


def shares(dimensions: int, cosine: float) -> np.ndarray:
    """Each block's share of the squared distance."""
    return (2 - 2 * cosine) * np.diff(block_edges(dimensions)) / dimensions + SLACK


def cell_of(points: np.ndarray) -> np.ndarray:
    """The cell named by the signs of some coordinates."""
    return (points > 0) @ (1 << np.arange(points.shape[1]))


def visits(points: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and cell of all cells that lie within a squared distance ``most`` of each point, its own included."""
    rows, cells, spent = np.arange(len(points)), cell_of(points), np.zeros(len(points))
    for i, square in enumerate((points * points).T):
        more = spent + square[rows]
        near = more <= most
        rows, cells, spent = (np.concatenate(c) for c in (
            (rows, rows[near]), (cells, cells[near] ^ (1 << i)), (spent, more[near])))
    return rows, cells


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Rows of equal length from a binary column."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]].view(kind).reshape(len(column), -1)


def _binary(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _meetings(batches: Iterator[pa.RecordBatch], read: Callable[[pa.RecordBatch], tuple]) -> Iterator[tuple[tuple, tuple, tuple]]:
    """Place, residents and some visitors, from rows sorted by place with residents first."""
    place, residents = None, []
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in [*PLACE, "visitor"]])
        borders = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, stop in zip([0, *borders], [*borders, len(batch)]):
            if start == stop:
                continue
            *here, visitor = keys[:, start].tolist()
            if here != place:
                place, residents = here, []
            columns = read(batch.slice(start, stop - start))
            if not visitor:
                residents.append(columns)
            elif residents:
                residents = [tuple(map(np.concatenate, zip(*residents)))]
                for at in range(0, stop - start, TILE):
                    yield place, residents[0], tuple(c[at:at + TILE] for c in columns)


def near_duplicate_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Links of each vector: ``key, n_links, component_id, kept``.

    ``n_links`` counts the other vectors with at least this cosine,
    ``component_id`` is the smallest key reachable by links, and ``kept`` marks
    the row that has it.  Equal vectors are compared once.  Pairs are counted where
    they are found and never written out; only links enough to join each component
    are.  Cells get smaller as vectors get more, and a crowded one is spread over
    several tasks.

    Keys are integers.  Null, empty or zero vectors and vectors with null or
    non-finite components link with nothing.  Vectors of different lengths never
    link.  Repeated rows link like different ones, and the row of a null key
    links with nothing.  Other columns are ignored.
    """
    folder = new_folder(df.sparkSession, "vectors")
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    links_at_all = F.coalesce(F.col("id").isNotNull() & ~odd & F.exists("v", lambda x: x != 0), F.lit(False))
    usable = rows.where(links_at_all)
    distinct = usable.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies"))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors at a length that keeps squares finite, and turned ones of length one."""
        for batch in batches:
            kept, turned = [], []
            for v in batch.column("v").to_pylist():
                v = np.array(v)
                v = np.ldexp(v, -np.frexp(np.abs(v).max())[1])  # powers of two change no digit
                kept.append(v.tobytes())
                turned.append((v / np.linalg.norm(v) @ turns.setdefault(len(v), rotation(len(v)))).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copies"), pa.array(kept, pa.binary()),
                                              pa.array(turned, pa.binary())], ["id", "copies", "v", "turned"])

    turns: dict[int, np.ndarray] = {}
    vectors = settle(distinct.mapInArrow(turn, "id long, copies long, v binary, turned binary"), f"{folder}/distinct")
    bits = max(1, (vectors.count() // CELL).bit_length())

    def place(visiting: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector as a resident of its cell, and as a visitor of all cells within reach, for each block."""
        for batch in batches:
            sizes = np.array([len(t) // 8 for t in batch.column("turned").to_pylist()])
            for size in np.unique(sizes):
                mine = np.flatnonzero(sizes == size)
                turned, ids = _matrix(batch.column("turned").take(pa.array(mine)), np.float64), batch.column("id").to_numpy()[mine]
                edges = block_edges(int(size))
                for block, share in enumerate(shares(int(size), cosine)):
                    own = turned[:, edges[block]:edges[block + 1]]
                    coarse = np.rint(own * STEPS).astype(np.int8)
                    for at in range(0, len(own), 256):
                        near, cells = visits(own[at:at + 256, :bits], share / 2 + SLACK if visiting else -1.0)
                        homes = np.arange(len(own[at:at + 256]))
                        who = np.concatenate([homes, near]) + at
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.full(len(who), size, np.int32)), pa.array(np.full(len(who), block, np.int32)),
                            pa.array(np.concatenate([cell_of(own[at:at + 256, :bits]), cells])),
                            pa.array(np.repeat(np.int32([0, 1]), [len(homes), len(near)])), pa.array(ids[who]),
                            _binary(coarse[who])], ["size", "block", "cell", "visitor", "id", "coarse"])

    cells, homes = (vectors.select("id", "turned").mapInArrow(
        partial(place, visiting), "size int, block int, cell long, visitor int, id long, coarse binary") for visiting in (True, False))
    crowded = homes.where("visitor = 0").groupBy("size", "block", "cell").agg(F.ceil(F.count("*") / RESIDENTS).alias("parts")).where("parts > 1")
    # There is a crowded cell for each RESIDENTS vectors of a block at most.
    parts = F.coalesce("parts", F.lit(1))
    part = F.when(F.col("visitor") == 0, F.array(F.pmod(F.xxhash64("id"), parts))).otherwise(F.sequence(F.lit(0).cast("long"), parts - 1))
    cells = cells.join(F.broadcast(crowded), ["size", "block", "cell"], "left").select(
        "size", "block", "cell", F.explode(part).alias("part"), "visitor", "id", "coarse")

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Residents and visitors that may be near one another."""
        read = lambda batch: (batch.column("id").to_numpy(), _matrix(batch.column("coarse"), np.int8).astype(np.float32))
        found = []
        for (size, block, *where), (ids, here), (guests, there) in _meetings(batches, read):
            reach = np.sqrt(shares(size, cosine)[block]) * STEPS + np.sqrt(here.shape[1])
            far = (here * here).sum(axis=1) + (there * there).sum(axis=1)[:, None] - 2 * there @ here.T
            near = (far <= reach * reach) & (guests[:, None] != ids)
            for visitor, who in enumerate((ids[near.any(axis=0)], guests[near.any(axis=1)])):
                found += [(size, block, *where, visitor, i) for i in who.tolist()]
            if len(found) > 8192:
                yield rows_of(found)
                found = []
        if found:
            yield rows_of(found)

    def rows_of(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], [*PLACE, "visitor", "id"])

    def sorted_by_place(table: DataFrame) -> DataFrame:
        return table.repartition(*PLACE).sortWithinPartitions(*PLACE, "visitor")

    near = sorted_by_place(cells).mapInArrow(screen, "size int, block int, cell long, part long, visitor int, id long").distinct()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links found in each place; a pair counts in its first block within budget, where the nearer to zero visits."""
        read = lambda batch: (batch.column("id").to_numpy(), batch.column("copies").to_numpy(),
                              _matrix(batch.column("v"), np.float64), _matrix(batch.column("turned"), np.float64))
        for (size, block, *_), (a, m, v, x), (b, n, w, y) in _meetings(batches, read):
            length = np.sqrt(np.einsum("ij,ij->i", w, w)[:, None] * np.einsum("ij,ij->i", v, v))
            guests, hosts = np.nonzero((w @ v.T >= (cosine - SLACK) * length) & (b[:, None] != a))
            ids, counts, forest = np.concatenate([a, b]), np.zeros(len(a) + len(b), np.int64), Forest(len(a) + len(b))
            edges = block_edges(size)
            own = slice(edges[block], min(edges[block] + bits, edges[block + 1]))
            for at in range(0, len(guests), PAIRS):
                guest, host = guests[at:at + PAIRS], hosts[at:at + PAIRS]
                dot = np.einsum("ij,ij->i", w[guest], v[host])
                linked = dot / np.sqrt(np.einsum("ij,ij->i", w[guest], w[guest]) * np.einsum("ij,ij->i", v[host], v[host])) >= cosine
                p, q = y[guest], x[host]
                inside = np.add.reduceat((p - q) ** 2, edges[:-1], axis=1) <= shares(size, cosine)
                crossed = (p[:, own] > 0) != (q[:, own] > 0)
                ours, theirs = (np.where(crossed, z[:, own] ** 2, 0).sum(axis=1) for z in (p, q))
                first = inside[:, block] & ~inside[:, :block].any(axis=1)
                mine = linked & first & ((ours < theirs) | (ours == theirs) & (b[guest] < a[host]))
                guest, host = guest[mine], host[mine]
                np.add.at(counts, host, n[guest])
                np.add.at(counts, guest + len(a), m[host])
                forest.link(host, guest + len(a))
            if not counts.any():
                continue
            some, (i, j) = np.flatnonzero(counts), forest.links()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([ids[some], ids[i]])), pa.array(np.concatenate([counts[some], np.zeros(len(i), np.int64)])),
                 pa.array(np.concatenate([ids[some], ids[j]]))], ["id", "links", "other"])

    found = sorted_by_place(near.join(vectors, "id")).mapInArrow(link, "id long, links long, other long")
    found = settle(found, f"{folder}/links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "id", "other")
    first = distinct.join(links, "id", "left").join(groups, groups.node == F.col("id"), "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    named = usable.join(first, "v").select("id", "n_links", "component")
    alone = rows.where(~links_at_all).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return named.union(alone).select(F.col("id").alias(key), "n_links", F.col("component").alias("component_id"),
                                     F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))
