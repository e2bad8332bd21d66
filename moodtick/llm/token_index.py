"""Token-id files with keyed access through a minimal perfect hash index.

A folder holds, for each range of document keys, a payload of raw token ids and
an index.  The index gives each of its n keys a slot of its own among n, where
the document's place in the payload and a fingerprint of the key are stored.  A
lookup takes a few hash probes, whatever n is.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtick.llm.storage import file_system, write_new
from moodtick.llm.tokens import END_ID, encoded_documents

#: Bits of a level for each key that reaches it. More bits: fewer levels, a larger index.
BITS_PER_KEY = 2


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit keys, one function for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PerfectHash:
    """Maps each of n distinct keys to its own slot among 0 .. n-1.

    Level by level, keys hash into a bit array; a key alone in its bit is done,
    the others go on to the next level.  A slot is the number of set bits before
    the key's bit.
    """

    def __init__(self, sizes: list[int], words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        sizes, levels = [], []
        while len(keys):
            size = -(-BITS_PER_KEY * len(keys) // 64) * 64
            at = mixed(keys, len(sizes)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[at.astype(np.int64)]]
        return cls(sizes, np.concatenate(levels) if levels else np.empty(0, np.uint64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slots of keys; a key that was never added gets any slot, or -1."""
        found, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = mixed(keys[left], level) % np.uint64(size)
            word, bit = base // 64 + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (self.words[word] >> bit & np.uint64(1)).astype(bool)
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (self.before[word] + np.bitwise_count(below))[hit]
            left, base = left[~hit], base + size
        return found


ENTRY = np.dtype([("fingerprint", "<u4"), ("tokens", "<u4"), ("start", "<u8")])


def index_bytes(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """The index file of distinct keys: level count, level sizes, bit arrays, then an entry for each slot."""
    table = PerfectHash.build(keys)
    entries = np.zeros(len(keys), ENTRY)
    slots = table.slots(keys)
    entries["fingerprint"][slots] = mixed(keys, -1) >> np.uint64(32)
    entries["start"][slots], entries["tokens"][slots] = starts, lengths
    return [np.array([len(table.sizes), *table.sizes], "<u8").tobytes(), table.words.tobytes(), entries.tobytes()]


class TokenFile:
    """One payload and its index, opened for reading. Local files are memory-mapped."""

    def __init__(self, folder: str, name: str):
        fs, path = file_system(folder)
        ids, index = (self._open(fs, f"{path}/{name}.{kind}") for kind in ("ids", "index"))
        levels = int(np.frombuffer(index, "<u8", 1)[0])
        sizes = np.frombuffer(index, "<u8", levels, 8).astype(int).tolist()
        at = 8 * (levels + 1)
        self.table = PerfectHash(sizes, np.frombuffer(index, "<u8", sum(sizes) // 64, at))
        self.entries = np.frombuffer(index, ENTRY, offset=at + sum(sizes) // 8)
        self.ids = np.frombuffer(ids, "<u2" if name.startswith("u2") else "<u4")

    @staticmethod
    def _open(fs, path: str) -> pa.Buffer:
        if fs.type_name == "local":
            return pa.memory_map(path).read_buffer()
        with fs.open_input_file(path) as source:
            return source.read_buffer()

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and token count of each key's document; -1 and 0 for a key that isn't here."""
        slots = self.table.slots(keys) if len(self.entries) else np.full(len(keys), -1)
        entries = self.entries[slots] if len(self.entries) else np.zeros(len(keys), ENTRY)
        here = (slots >= 0) & (entries["fingerprint"] == mixed(keys, -1) >> np.uint64(32))
        return np.where(here, entries["start"].astype(np.int64), -1), np.where(here, entries["tokens"], 0)


def write_token_files(df: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                      end_id: int = END_ID, vocabulary_size: int = 65_536) -> DataFrame:
    """Write the ids of every text, an end id behind each, in ascending order of an integer key.

    Ids take two bytes each if the vocabulary allows it.  The catalogue of the
    written files is saved in the folder too and returned: ``doc_id, file``, a
    row for each distinct key.  It names only files of tasks that succeeded.

    A null or empty text is its end id alone.  Rows with a null key come first
    in the payload, but no lookup finds them; of rows with one key, all are
    written and the first is found.  Other columns are ignored.  An empty table
    gives an empty catalogue.
    """
    wide = "u4" if vocabulary_size > 65_536 else "u2"
    rows = df.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = file_system(folder)
        name, keys, lengths, out = f"{wide}-{uuid.uuid4().hex}", [], [], None
        for batch in batches:
            if out is None:
                fs.create_dir(path, recursive=True)
                out = fs.open_output_stream(f"{path}/{name}.ids")
            keys += batch.column("doc_id").to_pylist()
            for _, ids in encoded_documents(batch.column("text"), tokenizer, end_id):
                out.write(ids.astype(f"<{wide}").tobytes())
                lengths.append(len(ids))
        if out is None:
            return
        out.close()
        nulls = sum(k is None for k in keys)  # these sort first
        distinct, first = np.unique(np.array(keys[nulls:], np.int64), return_index=True)
        ends = np.cumsum([0, *lengths])
        write_new(fs, f"{path}/{name}.index", index_bytes(distinct, ends[:-1][nulls + first], np.array(lengths)[nulls + first]))
        for at in range(0, len(distinct), 65_536):
            part = distinct[at:at + 65_536]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array([name] * len(part)), pa.array(np.full(len(part), ends[-1]))],
                ["doc_id", "file", "file_tokens"])

    rows.mapInArrow(write, "doc_id long, file string, file_tokens long").write.parquet(f"{folder}/catalogue")
    return read_catalogue(df.sparkSession, folder)


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("doc_id long, file string, file_tokens long").parquet(f"{folder}/catalogue")


def read_documents(catalogue: DataFrame, folder: str) -> DataFrame:
    """Look up catalogue rows in their files by key and read the ids.

    Returns ``doc_id, start, n_tokens, ids_crc32``: the ids of all documents
    before this one in the folder, the document's ids with its end id, and their
    CRC-32 as little-endian unsigned 32-bit integers.  To read some documents
    only, join the catalogue with their keys first.
    """
    files = read_catalogue(catalogue.sparkSession, folder).groupBy("file").agg(
        F.min("doc_id").alias("first"), F.max("file_tokens").alias("tokens"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    files = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("file_start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, opened = None, None
        for batch in batches:
            keys, names = batch.column("doc_id").to_numpy(), batch.column("file").to_numpy(zero_copy_only=False)
            start, tokens, crc = (np.zeros(len(keys), np.int64) for _ in range(3))
            for wanted in dict.fromkeys(names):
                if wanted != name:
                    name, opened = wanted, TokenFile(folder, wanted)
                rows = np.flatnonzero(names == wanted)
                start[rows], tokens[rows] = opened.find(keys[rows])
                for row in rows:
                    ids = opened.ids[start[row]:start[row] + tokens[row]]
                    crc[row] = zlib.crc32(ids.astype("<u4"))
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("file"), *map(pa.array, (start, tokens, crc))],
                                             ["doc_id", "file", "start", "n_tokens", "ids_crc32"])

    found = catalogue.select("doc_id", "file").mapInArrow(
        read, "doc_id long, file string, start long, n_tokens long, ids_crc32 long")
    return found.join(files, "file").select("doc_id", (F.col("file_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
