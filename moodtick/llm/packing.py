"""Packing examples into fixed-length training sequences by vector bin packing.

A sequence has room for so many tokens, segments and loss-bearing tokens.  An
open sequence takes, again and again, the waiting example whose demand has the
largest dot product with the room that is left, both as shares of the limits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.llm.tokens import END_ID, encoded_documents


class Limits(NamedTuple):
    """Room of one sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class Placed(NamedTuple):
    """A piece of an example: where it starts in the example, and where in its sequence."""

    item: int
    start: int
    length: int
    sequence: int
    offset: int


class Packer:
    """Places a stream of examples; at most ``waiting`` of them wait at a time.

    With ``cut``, the last gap of a sequence is filled with the front of an
    example, and a sequence that still is not full is cut at powers of two, so
    that no sequence needs padding.  Cutting takes every token as loss-bearing.
    """

    def __init__(self, limits: Limits, cut: bool, waiting: int = 1024):
        self.limits, self.cut, self.waiting = np.array(limits, np.int64), cut, waiting
        self.need = np.zeros((2 * waiting, 3), np.int64)
        self.items = np.zeros(2 * waiting, np.int64)
        self.starts = np.zeros(2 * waiting, np.int64)
        self.n = self.sequences = 0

    def add(self, item: int, tokens: int, loss_tokens: int) -> list[Placed]:
        placed, start = [], 0
        if self.cut:
            most = int(min(self.limits[0], self.limits[2]))
            while tokens - start >= most:
                placed += self._close([(item, start, most)])
                start += most
            loss_tokens = tokens - start
        elif (np.array([tokens, 1, loss_tokens]) > self.limits).any():
            return self._close([(item, 0, tokens)])
        if tokens > start or not self.cut:
            self.need[self.n] = tokens - start, 1, loss_tokens
            self.items[self.n], self.starts[self.n] = item, start
            self.n += 1
        while self.n >= self.waiting:
            placed += self._fill()
        return placed

    def finish(self) -> list[Placed]:
        placed = []
        while self.n:
            placed += self._fill()
        return placed

    def _take(self, i: int) -> None:
        self.n -= 1
        for column in (self.need, self.items, self.starts):
            column[i] = column[self.n]

    def _fill(self) -> list[Placed]:
        room, pieces = self.limits.copy(), []
        while self.n and room.min() > 0:
            need = self.need[:self.n]
            fits = (need <= room).all(axis=1)
            if fits.any():
                best = int(np.where(fits, need @ (room / self.limits**2), -1.0).argmax())
                length = int(need[best, 0])
                pieces.append((int(self.items[best]), int(self.starts[best]), length))
                room -= need[best]
                self._take(best)
            elif self.cut:
                length, best = int(min(room[0], room[2])), int(need[:, 0].argmax())
                pieces.append((int(self.items[best]), int(self.starts[best]), length))
                room -= (length, 1, length)
                self.need[best] -= (length, 0, length)
                self.starts[best] += length
            else:
                break
        return self._close(pieces)

    def _close(self, pieces: list[tuple[int, int, int]]) -> list[Placed]:
        left = sum(p[2] for p in pieces)
        whole = left == self.limits[0] or not self.cut
        placed, offset, size = [], 0, left if whole else 1 << left.bit_length() - 1
        for item, start, length in pieces:
            while True:
                part = min(length, size - offset)
                placed.append(Placed(item, start, part, self.sequences, offset))
                start, length, offset = start + part, length - part, offset + part
                if offset == size and not whole and (left := left - size):
                    self.sequences, offset, size = self.sequences + 1, 0, 1 << left.bit_length() - 1
                if not length:
                    break
        self.sequences += 1
        return placed


def _first_sequence() -> int:
    """Sequence ids of a task start here, so that tasks never share one."""
    return TaskContext.get().partitionId() << 36


PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def pack_texts(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", limits: Limits = Limits(),
               end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Pack whole texts, each with an end id behind it, into full sequences.

    Returns a row for each piece: its document's key, where the piece starts in
    the document, its length, the CRC-32 of its ids as little-endian unsigned
    32-bit integers, the document's length, and the sequence and offset that
    hold it; with ``with_ids`` also the ids.  Each id lies in exactly one piece.

    A null or empty text is its end id alone.  Null and repeated keys are packed
    like any other row.  Other columns are ignored.  No rows give no pieces.
    Documents stay in the task that reads them; nothing is shuffled.
    """
    rows = df.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first, held, number = Packer(limits, cut=True), _first_sequence(), {}, 0

        def rows_of(placed: list[Placed], type_: pa.DataType) -> pa.RecordBatch:
            table, keys, ids = [], [], []
            for item, start, length, sequence, offset in placed:
                document = held[item]
                piece = document[1][start:start + length]
                table.append((start, length, zlib.crc32(piece.astype("<u4")), len(document[1]), first + sequence, offset))
                keys.append(document[0])
                ids.append(piece.astype(np.int32))
                document[2] -= length
                if not document[2]:
                    del held[item]
            columns = [pa.array(c, pa.int64()) for c in zip(*table)]
            names, columns = ["doc_id", *schema.names], [pa.array(keys, type_), *columns]
            if with_ids:
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))))
                names.append("ids")
            return pa.RecordBatch.from_arrays(columns, names)

        type_, placed = pa.int64(), []
        for batch in batches:
            keys, type_ = batch.column("doc_id"), batch.schema.field("doc_id").type
            for row, ids in encoded_documents(batch.column("text"), tokenizer, end_id):
                held[number] = [keys[row].as_py(), ids, len(ids)]
                placed += packer.add(number, len(ids), len(ids))
                number += 1
                if len(placed) >= 4096:
                    yield rows_of(placed, type_)
                    placed = []
        placed += packer.finish()
        if placed:
            yield rows_of(placed, type_)

    return rows.mapInArrow(pack, f"doc_id {kind}, {PIECES}" + ", ids array<int>" * with_ids)


def pack_examples(df: DataFrame, key: str, tokens: str, loss_tokens: str, limits: Limits = Limits()) -> DataFrame:
    """Pack instruction examples whole, from their token and loss-token counts.

    Returns ``key, n_tokens, sequence_id, offset, fits``.  An example beyond a
    limit gets a sequence of its own and ``fits`` false.  Null counts are zero.
    """
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(tokens).cast("long"), F.lit(0)).alias("tokens"),
                     F.coalesce(F.col(loss_tokens).cast("long"), F.lit(0)).alias("loss"))
    kind = rows.schema["key"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first, keys, number, type_ = Packer(limits, cut=False), _first_sequence(), {}, 0, None

        def rows_of(placed: list[Placed]) -> pa.RecordBatch:
            found = [keys.pop(p.item) for p in placed]
            return pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in found], type_), pa.array([p.length for p in placed], pa.int64()),
                 pa.array([first + p.sequence for p in placed], pa.int64()),
                 pa.array([p.offset for p in placed], pa.int64()), pa.array([f for _, f in found], pa.bool_())],
                ["key", "n_tokens", "sequence_id", "offset", "fits"])

        for batch in batches:
            type_ = batch.schema.field("key").type
            placed = []
            for k, n, loss in zip(*(batch.column(c).to_pylist() for c in ("key", "tokens", "loss"))):
                keys[number] = k, n <= limits.tokens and loss <= limits.loss_tokens
                placed += packer.add(number, n, loss)
                number += 1
            if placed:
                yield rows_of(placed)
        if placed := packer.finish():
            yield rows_of(placed)

    packed = rows.mapInArrow(pack, f"key {kind}, n_tokens long, sequence_id long, offset long, fits boolean")
    return packed.withColumnRenamed("key", key)
