"""Stretches of text that repeat themselves, found with an enhanced suffix array over words.

A stretch with period p ends where two suffixes p words apart agree on exactly p
more words, so both lie in the interval of the suffix array that shares p words, in
different parts of it.  For each interval, all parts but the largest are gone
through, and the inverse suffix array tells whether the suffix p words further or
nearer lies in the same interval.  Squares found so are rotated to the left as far
as they go, which merges them into whole runs.  That takes n log n steps for n
words.  Documents share arrays, but no suffix reaches beyond its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.llm.tokens import gather, slices

#: Text handled at once, one whole text at least.
SLICE_BYTES = 4 << 20


def _group_starts(key: np.ndarray) -> np.ndarray:
    """For each element of a sorted array, where its group of equals begins."""
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return np.repeat(new, np.diff(new, append=len(key)))


def suffix_ranks(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for 1, 2, 4 … words the rank of what stands there; equal ranks mean equal words.

    ``ends`` gives for each word where its document ends.  Documents come in turn
    in the array.  Only suffixes that still tie are sorted again.
    """
    key = ends * (words.max() + 1) + words
    order = np.argsort(key, kind="stable")
    slots, groups = np.arange(len(words)), _group_starts(key[order])
    rank = np.empty(len(words), np.int32)
    rank[order] = groups
    levels, reach = [rank], 1
    while True:
        tied = np.zeros(len(groups), bool)
        tied[1:] = groups[1:] == groups[:-1]
        tied[:-1] |= tied[1:]
        slots, groups = slots[tied], groups[tied]
        if not len(slots):
            return order, levels
        own = order[slots]
        ahead = own + reach
        inside = ahead < ends[own]
        key = groups * (len(words) + 1)
        key[inside] += rank[ahead[inside]] + 1
        again = np.argsort(key, kind="stable")
        order[slots], groups = own[again], slots[_group_starts(key[again])]
        rank = rank.copy()
        rank[order[slots]] = groups
        levels.append(rank)
        reach *= 2


def shared_words(order: np.ndarray, levels: list[np.ndarray], ends: np.ndarray) -> np.ndarray:
    """How many words each suffix shares with the one before it in the array; one more zero at the end."""
    shared = np.zeros(len(order) + 1, np.int64)
    a, b, at, top = order[:-1], order[1:], np.arange(1, len(order)), []
    for level in levels:
        same = level[a] == level[b]
        a, b, at = a[same], b[same], at[same]
        top.append(at)
    for k in reversed(range(len(levels))):
        at = top[k]
        x, y = order[at - 1] + shared[at], order[at] + shared[at]
        inside = (x < ends[order[at]]) & (y < ends[order[at]])
        at, x, y = at[inside], x[inside], y[inside]
        shared[at[levels[k][x] == levels[k][y]]] += 1 << k
    return shared


def _next_below(values: np.ndarray, or_equal: bool) -> np.ndarray:
    """For each place with a value above zero, the next one with a smaller value (or an equal one). The last value is zero."""
    to = np.arange(1, len(values) + 1)
    least = values + or_equal
    open_ = np.flatnonzero(values)
    while len(open_):
        open_ = open_[values[to[open_]] >= least[open_]]
        to[open_] = to[to[open_]]
    return to


def _squares(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """End and half length of squares that can't move on to the right."""
    order, levels = suffix_ranks(words, ends)
    shared = shared_words(order, levels, ends)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))

    # Intervals lie between places where suffixes share fewer words.
    after, part_end = _next_below(shared, False), _next_below(shared, True)
    before = len(shared) - 1 - _next_below(shared[::-1], False)[::-1]
    first = len(shared) - 1 - _next_below(shared[::-1], True)[::-1] == before
    border = np.flatnonzero((shared > 0) & (after - before >= exponent))
    head = border[first[border]]
    part = np.concatenate([border, before[head]])
    size = np.concatenate([part_end[border] - border, head - before[head]])
    of = np.concatenate([border, head])
    ranked = np.lexsort((size, after[of], before[of]))
    of, part, size = of[ranked], part[ranked], size[ranked]
    largest = np.ones(len(of), bool)
    largest[:-1] = (before[of[1:]] != before[of[:-1]]) | (after[of[1:]] != after[of[:-1]])
    of, part, size = of[~largest], part[~largest], size[~largest]

    suffix, of = order[gather(part, size)], np.repeat(of, size)
    period = shared[of]
    found = []
    for square, other in ((suffix, suffix + period), (suffix - period, suffix - period)):
        end = square + 2 * period
        inside = (square >= starts[suffix]) & (end <= ends[suffix])
        square, other, end, p, own = square[inside], other[inside], end[inside], period[inside], of[inside]
        meets = (place[other] >= before[own]) & (place[other] < after[own])
        end, p = end[meets], p[meets]
        stops = (end == ends[end - 1]) | (words[np.minimum(end, len(words) - 1)] != words[end - p])
        found.append(end[stops] * len(words) + p[stops])
    return np.divmod(np.unique(np.concatenate(found)), len(words))


def _rotate(words: np.ndarray, starts: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Where the runs begin that end with these squares."""
    start, open_, step = end - 2 * period, np.arange(len(end)), 8
    while len(open_):
        left = start[open_, None] - 1 - np.arange(step)
        inside = left >= starts[end[open_] - 1][:, None]
        left = np.maximum(left, 0)
        same = inside & (words[left] == words[left + period[open_, None]])
        moved = np.where(same.all(axis=1), step, same.argmin(axis=1))
        start[open_] -= moved
        open_ = open_[moved == step]
        step = max(8, min(2 * step, (1 << 20) // max(1, len(open_))))
    return start


def find_runs(words: np.ndarray, ends: np.ndarray, exponent: int = 4, shortest: int = 6) -> np.ndarray:
    """Start, length and smallest period of all runs, in order of start and period.

    ``words`` holds numbers of words, document after document, and ``ends`` where
    each document ends.  A run repeats its first ``period`` words ``exponent``
    times or more, has ``shortest`` words at least, and can't be made longer.
    """
    lengths = np.diff(ends, prepend=0)
    starts, ends = np.repeat(ends - lengths, lengths), np.repeat(ends, lengths)
    runs = [np.empty((3, 0), np.int64)]
    end, period = _squares(words, starts, ends, exponent) if len(words) else np.empty((2, 0), np.int64)
    while len(end):
        # Squares are in order of end and period; the shortest period goes first and explains multiples of it.
        new = np.concatenate([[True], end[1:] != end[:-1]])
        start = _rotate(words, starts, end[new], period[new])
        runs.append(np.stack([start, end[new] - start, period[new]]))
        rest = ~new & (end - 2 * period < start[np.cumsum(new) - 1])
        end, period = end[rest], period[rest]
    found = np.concatenate(runs, axis=1)
    found = found[:, found[1] >= np.maximum(shortest, exponent * found[2])]
    return found[:, np.lexsort((found[2], found[0]))]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts, between ASCII white space, and where each text's words end. A null text has none."""
    plain = pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.large_string()), r"[\t-\r]", " ")
    parts = pc.split_pattern(plain, " ")
    words = parts.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    counted = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return words.filter(real), counted[np.cumsum(pc.list_value_length(parts))]


def collapse_runs(df: DataFrame, key: str = "doc_id", text: str = "text", exponent: int = 4, shortest: int = 6) -> DataFrame:
    """``key, runs, collapsed``: the runs of each text, and the text with only the first period of each.

    Each run is a struct ``start, length, period`` in words from 0, ordered by
    start and period.  ``collapsed`` has a single space between words.  A word
    goes if any run has it behind its first period.

    A null or empty text has no runs and an empty collapsed text.  Rows are
    judged one by one, so repeated rows and null keys stay, and other columns
    are ignored.  Memory follows the longest text.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, part in slices(batch.column(1), SLICE_BYTES):
                words, ends = split_words(part)
                codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
                runs = find_runs(codes, ends, exponent, shortest)
                # A word is covered while more repeats have begun than ended.
                cover = np.zeros(len(codes) + 1, np.int64)
                np.add.at(cover, runs[0] + runs[2], 1)
                np.add.at(cover, runs[0] + runs[1], -1)
                kept = np.cumsum(cover[:-1]) == 0
                kept_ends = np.concatenate([[0], np.cumsum(kept)])[ends]
                left = pa.ListArray.from_arrays(np.concatenate([[0], kept_ends]).astype(np.int32), words.filter(pa.array(kept)).cast(pa.string()))
                run_ends = np.searchsorted(runs[0], ends)
                own = runs[0] - np.concatenate([[0], ends])[np.searchsorted(ends, runs[0], side="right")]
                listed = pa.ListArray.from_arrays(np.concatenate([[0], run_ends]).astype(np.int32), pa.StructArray.from_arrays(
                    [pa.array(own), pa.array(runs[1]), pa.array(runs[2])], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), listed,
                                                  pc.binary_join(left, " ")], ["key", "runs", "collapsed"])

    rows = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(collapse, schema).withColumnRenamed("key", key)
