"""Removal of passages that an earlier document, or an earlier part of the same one, already has.

A passage is a run of whole lines with ``min_words`` words or more.  Each line of
it lies in a stretch that is just long enough: one that begins at some line and
ends as soon as it has the words, or one that ends at some line and begins as late
as it can.  So lines go exactly if such a stretch of theirs has an earlier place.

Winnowing keeps most stretches out of that comparison.  Each has a shorter run of
lines within it that stands for it, the one with the least hash.  Equal stretches
have equal runs, so only stretches whose run occurs at several places are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.llm.storage import new_folder, settle

RUN = "id long, version long, at int, run long, stretches array<long>, first_lines array<int>, last_lines array<int>"


def line_hashes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, word count and number of each line that has words; words are parted by ASCII white space."""
    from xxhash import xxh64_intdigest

    hashes, words, numbers = [], [], []
    for number, line in enumerate(text.encode("utf-8", "surrogatepass").split(b"\n")):
        if own := line.split():
            hashes.append(xxh64_intdigest(b" ".join(own)))
            words.append(len(own))
            numbers.append(number)
    return np.array(hashes, np.uint64).view(np.int64), np.array(words, np.int64), np.array(numbers, np.int64)


def winnowed(hashes: np.ndarray, words: np.ndarray, min_words: int) -> tuple[list[int], list[int]]:
    """Hashes of the runs of half of ``min_words`` words from each line on, and the run that stands for each stretch.

    The stretches begin at each line in turn, as long as ``min_words`` words follow.
    """
    from xxhash import xxh64_intdigest

    before = np.concatenate([[0], np.cumsum(words)])
    starts = before[:-1]
    run_ends = np.searchsorted(before, starts + -(-min_words // 2)).tolist()
    window_ends = np.searchsorted(before, starts + min_words).tolist()
    count, chosen, prints = len(words), [], []
    for start, stop in enumerate(run_ends):
        if stop > count:
            break
        prints.append(xxh64_intdigest(hashes[start:stop].tobytes()))
    best, last = -1, -1  # the run with the least hash so far, and the window's last run
    for start, stop in enumerate(window_ends):
        if stop > count:
            break
        if best < start:
            best, last = start, start
        while last + 1 < len(prints) and run_ends[last + 1] <= stop:
            last += 1
            if prints[last] <= prints[best]:
                best = last
        chosen.append(best)
        if best == start and last > start:  # the next window starts behind it
            best = min(range(start + 1, last + 1), key=lambda i: (prints[i], -i))
    return prints, chosen


def stretches(words: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """``(start, stop)`` of all runs of lines that have ``min_words`` words, but not without their first or not without their last line."""
    before = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(before, before[:-1] + min_words)
    starts = np.searchsorted(before, before[1:] - min_words, side="right") - 1
    return sorted({(i, j) for i, j in enumerate(ends.tolist()) if j < len(before)} | {(i, j) for j, i in enumerate(starts.tolist(), 1) if i >= 0})


def repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """Runs of lines that an earlier place has too: ``id, version, first_line, last_line``, from 0.

    Places are ordered by key, then by line.  ``version`` is a hash of the text,
    which tells apart rows with one key.  Runs of a document may overlap.
    """
    folder = new_folder(df.sparkSession, "lines")
    rows = df.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("version"), F.col(text).cast("string").alias("text"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            out = []
            for id_, version, text_ in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                hashes, words, numbers = line_hashes(text_.as_py())
                prints, chosen = winnowed(hashes, words, min_words)
                lines, own = numbers.tolist(), {}
                for start, stop in stretches(words, min_words):
                    own.setdefault(chosen[start], []).append((xxh64_intdigest(hashes[start:stop].tobytes()), lines[start], lines[stop - 1]))
                out += [(id_, version, lines[run], prints[run], *zip(*found)) for run, found in own.items()]
                if len(out) >= 4096:
                    yield _batch(out)
                    out = []
            if out:
                yield _batch(out)

    runs = settle(rows.mapInArrow(pick, RUN), f"{folder}/runs")
    # What occurs several times is written before the joins with it, as Spark then splits the rows of a very common run or stretch.
    several = settle(_earliest(runs.select("run", F.struct("id", "version", "at").alias("own")), "run").select("run"), f"{folder}/several")
    zipped = F.explode(F.arrays_zip("stretches", "first_lines", "last_lines")).alias("stretch")
    found = runs.join(several, "run").select("id", "version", zipped).select(
        F.col("stretch.stretches").alias("stretch"), F.struct("id", "version", F.col("stretch.first_lines").alias("first_line")).alias("own"),
        F.col("stretch.last_lines").alias("last_line"))
    found = settle(found, f"{folder}/stretches")
    earliest = settle(_earliest(found, "stretch"), f"{folder}/earliest")
    return found.join(earliest, "stretch").where("own != earliest").select("own.*", "last_line")


def _earliest(places: DataFrame, what: str) -> DataFrame:
    """The least ``own`` of each value that has several."""
    return places.groupBy(what).agg(F.min("own").alias("earliest"), F.max("own").alias("latest")).where("earliest != latest").drop("latest")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, versions, places, runs, *lists = zip(*rows)
    hashes = lambda values: pa.array(np.array(values, np.uint64).view(np.int64))
    ends = pa.array(np.cumsum([0, *map(len, lists[0])]), pa.int32())
    flat = [list(chain.from_iterable(column)) for column in lists]
    arrays = [hashes(flat[0]), pa.array(flat[1], pa.int32()), pa.array(flat[2], pa.int32())]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(versions, pa.int64()), pa.array(places, pa.int32()), hashes(runs),
         *[pa.ListArray.from_arrays(ends, values) for values in arrays]],
        ["id", "version", "at", "run", "stretches", "first_lines", "last_lines"])


def drop_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """``df`` without the passages of ``min_words`` words or more that an earlier place has, plus ``lines_removed``.

    A passage is a run of whole lines; lines without words neither break nor
    count towards one, and white space within lines does not matter.  The first
    place, by key and line, keeps it.  A document that is all repeated keeps an
    empty text.

    Keys are integers.  Rows with a null key or text stay as they are and lend
    no passages.  Rows equal in key and text count as one document.  Other
    columns pass through, except that ``lines_removed`` is replaced.
    """
    removed = settle(repeated_lines(df, key, text, min_words).distinct().groupBy("id", "version").agg(
        F.collect_list(F.struct("first_line", "last_line")).alias("runs")), new_folder(df.sparkSession, "repeated"))
    removed = removed.select(F.struct("id", "version").alias("place"), "runs")
    rows = df.select(F.struct("*").alias("row"), F.struct(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("version")).alias("place"))
    joined, whole, cut = rows.join(removed, "place", "left"), F.col("row")[text], F.col("runs").isNotNull()
    lines = F.split(whole, "\n")
    stay = F.filter(lines, lambda line, i: ~F.exists("runs", lambda run: i.between(run.first_line, run.last_line)))
    joined = joined.withColumn("stay", F.when(cut, stay))
    columns = {name: F.col("row")[name] for name in df.columns} | {
        text: F.when(cut, F.array_join("stay", "\n")).otherwise(whole),
        "lines_removed": F.when(cut, F.size(lines) - F.size("stay")).otherwise(0)}
    return joined.select(*[value.alias(name) for name, value in columns.items()])
