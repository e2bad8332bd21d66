"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick.llm.components import Forest, connected_components
from moodtick.llm.storage import new_folder, settle

BITS = 64
#: Fingerprints of one key that are compared in one task; more are dealt out in pairs of chunks.
CHUNK = 4096
#: Lanes of a comparison held in memory at once.
LANES = 1 << 15


def fingerprint(text: str | None, shingle: int, seed: int) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # ASCII letters and white space only
    if not words:
        return 0
    if len(words) > shingle:
        words = [b" ".join(s) for s in zip(*(words[i:] for i in range(shingle)))]
    else:
        words = [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, words, repeat(seed)), "<u8", len(words))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(df: DataFrame, text: str = "text", shingle: int = 3, seed: int = 42) -> DataFrame:
    """``df`` with a column ``fingerprint``, a signed 64-bit integer of the bits."""

    @F.pandas_udf("long")
    def of(texts):
        import pandas as pd

        return pd.Series(np.array([fingerprint(t, shingle, seed) for t in texts], np.uint64).view(np.int64))

    return df.withColumn("fingerprint", of(F.col(text).cast("string")))


def near(planes: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """Which of 64 fingerprints lie within ``radius`` bits of a query, for many lanes at once.

    ``planes[b]`` holds, for each lane, bit b of its 64 fingerprints.  Distances
    are counted vertically: differing bits are added to counters of one bit a
    plane by carry-save steps, and a counter that overflows stays marked.  Lanes
    whose fingerprints have all gone beyond the radius are abandoned.
    """
    width = int(radius + 1).bit_length()
    start = (1 << width) - 1 - radius  # so that a counter overflows at radius + 1
    full = np.uint64(2**64 - 1)
    counters = [np.full(len(queries), full if start >> i & 1 else 0, np.uint64) for i in range(width)]
    beyond, live = np.zeros(len(queries), np.uint64), np.arange(len(queries))
    result = np.zeros(len(queries), np.uint64)
    for bit in range(BITS):
        carry = planes[bit] ^ (np.uint64(0) - (queries >> np.uint64(bit) & np.uint64(1)))
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        beyond |= carry
        if bit % 16 == 15:
            stay = beyond != full
            if not stay.all():
                planes, queries, beyond, live = planes[:, stay], queries[stay], beyond[stay], live[stay]
                counters = [c[stay] for c in counters]
    result[live] = ~beyond
    return result


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """``[64, n / 64]`` words: word w of plane b holds bit b of fingerprints 64 w and after."""
    rows = np.unpackbits(fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(rows.reshape(-1, 64, BITS), axis=1, bitorder="little").transpose(2, 0, 1).copy().view("<u8")[..., 0]


def links_within(starts: np.ndarray, sizes: np.ndarray, fingerprints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that join what lies within ``radius`` bits, in each range of ``fingerprints``."""
    words = -(-sizes // 64)
    first = np.cumsum(words) - words
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows = np.repeat(starts, sizes) + within
    padded = np.full(words.sum() * 64, -1)
    padded[np.repeat(first, sizes) * 64 + within] = rows
    planes = bit_planes(np.where(padded < 0, 0, fingerprints[padded]))
    lanes = np.repeat(words, sizes)  # each fingerprint meets every word of its range
    ends, forest = np.cumsum(lanes), Forest(len(fingerprints))
    done = 0
    while done < len(rows):
        stop = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + LANES, side="right")))
        n = lanes[done:stop]
        query = np.repeat(rows[done:stop], n)
        word = np.repeat(np.repeat(first, sizes)[done:stop], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        found = near(planes[:, word], fingerprints[query], radius)
        hit = np.flatnonzero(found)
        lane, bit = np.nonzero(np.unpackbits(found[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        other = padded[word[hit[lane]] * 64 + bit]
        forest.link(query[hit[lane]][other >= 0], other[other >= 0])
        done = stop
    return forest.links()


def _keys(radius: int) -> list[Column]:
    """Parts of a fingerprint of which two fingerprints within the radius share one, each with its number.

    Of 2 ``radius`` blocks of bits, at least ``radius`` are untouched by the
    differences, so every choice of ``radius`` blocks is a key.
    """
    blocks, keys = 2 * radius, []
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    for number, chosen in enumerate(combinations(range(blocks), radius)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bits")))
    return keys


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``radius`` bits; no pair within it stays unjoined.

    ``fingerprints`` has distinct ``fingerprint`` values with an ``id`` each.
    Fingerprints that share a key are compared with each other.  A key with more
    of them than a task should hold has them dealt into chunks, and every pair of
    chunks becomes a key of its own.
    """
    keyed = fingerprints.select("id", "fingerprint", F.explode(F.array(*_keys(radius))).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > CHUNK).select("key", F.ceil(F.col("count") / CHUNK).alias("chunks"))
    keyed = keyed.join(large, "key", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    own = F.pmod(F.xxhash64("id"), F.col("chunks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    keyed = keyed.select("id", "fingerprint", "key", F.explode(pairs).alias("pair"))
    keyed = keyed.select("id", "fingerprint", F.xxhash64("key.part", "key.bits", "pair.low", "pair.high").alias("key"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64) for _ in range(3)]
        for batch in (*batches, None):
            if batch is not None:
                held = [np.concatenate([h, batch.column(i).to_numpy()]) for i, h in enumerate(held)]
            ids, fingerprints_, keys = held
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]]) if len(keys) else np.zeros(1, int)
            if batch is not None:  # the last key may go on in the next batch
                cuts = cuts[:-1]
                held = [h[cuts[-1] if len(cuts) else 0:] for h in held]
            sizes = np.diff(cuts)
            several = sizes > 1
            if several.any():
                a, b = links_within(cuts[:-1][several], sizes[several], fingerprints_.view(np.uint64), radius)
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3,
                          seed: int = 42) -> DataFrame:
    """``key, fingerprint, component_id`` for each row of ``df``.

    A text is lower-cased (ASCII), split at ASCII white space and read as
    shingles of ``shingle`` words; a shorter text is one shingle, and a text
    without words has fingerprint zero.  Rows whose fingerprints differ in at
    most ``radius`` bits are linked; ``component_id`` is the smallest key
    reachable.  ``fingerprint`` is in hexadecimal.

    Keys are integers.  A null text has no words; a row with a null key gets its
    group like any other but never names one, unless all its group has null keys.
    Repeated rows share a group.  Other columns are ignored.
    """
    folder = new_folder(df.sparkSession, "simhash")
    rows = with_fingerprints(df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")), "text", shingle, seed)
    rows = settle(rows.select("id", "fingerprint"), f"{folder}/rows")
    distinct = settle(rows.groupBy("fingerprint").agg(F.min("id").alias("id")), f"{folder}/fingerprints")
    nodes = distinct.where("id is not null")
    groups = connected_components(fingerprint_links(nodes, radius), "a", "b")
    named = distinct.join(groups, distinct.id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    named = settle(named, f"{folder}/groups")
    return rows.join(named, "fingerprint").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of ``df`` that have the smallest key of their group; options as for ``near_duplicate_groups``.

    Rows that repeat this key all stay, as do rows with a null key.
    """
    groups = near_duplicate_groups(df, key, **options)
    gone = groups.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return df.join(gone, key, "left_anti")
