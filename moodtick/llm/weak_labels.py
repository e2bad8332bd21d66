"""Quality classifier learned without labels.

Simple labelling rules each vote good, bad or nothing on a document.  Their
accuracies come from expectation maximisation over how often each pattern of
votes occurs, as if documents had a hidden class and rules erred on their own.
The resulting class probabilities train a linear scorer over hashed features of
words, which then judges every document, also those on which no rule votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.llm.ngram_scores import hashed_words
from moodtick.llm.storage import new_folder, settle
from moodtick.llm.tokens import slices

BUCKETS = 1 << 16
#: Buckets of words, and of what is told of a whole text.
SLOTS = BUCKETS + 11 + 64
ROUNDS = 100
LEARNING_RATE = 0.5
#: Times the scorer goes over each slice of a task's documents.
PASSES = 5
#: A fault is so many times as frequent among bad documents at least; without such a bound the classes may swap.
FAULT_RATIO = 100
NONE, BAD, GOOD = 0, 1, 2


def votes(texts: pa.Array, ends: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """One vote a rule for each text, from its characters, its words and its share of repeated words.

    Most rules know one fault each and say nothing of other texts; the last two know ordinary prose.
    """
    data = pc.fill_null(texts, "").cast(pa.large_binary())
    sizes = pc.binary_length(data).to_numpy(zero_copy_only=False)
    joined = np.frombuffer(b"".join(data.to_pylist()) + b" ", np.uint8)
    begins = np.cumsum(sizes) - sizes
    words = np.maximum(1, np.diff(ends, prepend=0) - 1)

    def count(chars: bytes) -> np.ndarray:
        wanted = np.zeros(256, np.uint8)
        wanted[list(chars)] = 1
        return np.where(sizes > 0, np.add.reduceat(wanted[joined], begins, dtype=np.int64), 0)

    def prose(share: np.ndarray, low: float, high: float) -> np.ndarray:
        return np.where((share >= low) & (share <= high), GOOD, NONE)

    return np.stack([
        np.where(count(b"#*$%&") >= 0.3 * words, BAD, NONE),
        np.where(count(b"|<>{}[]") >= 0.2 * words, BAD, NONE),
        np.where(count(b"!?") >= 0.4 * words, BAD, NONE),
        np.where(count(bytes(range(65, 91))) >= 0.4 * np.maximum(1, sizes), BAD, NONE),
        np.where(repeated >= 0.8, BAD, NONE),
        prose(count(b".,") / words, 0.02, 0.4),
        prose(sizes / words, 4.0, 12.0)], axis=1)


def fit_rules(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of the good class for each pattern of votes.

    Starts from the belief that one fault outweighs ordinary prose; the vote
    probabilities of both classes and the share of good documents are then
    estimated in turn with the patterns' classes.
    """
    belief = np.where((patterns == BAD).any(axis=1), 0.1, np.where((patterns == GOOD).any(axis=1), 0.9, 0.5))
    for _ in range(ROUNDS):
        weights = belief * counts, (1 - belief) * counts
        odds = np.full(len(patterns), np.log((weights[0].sum() + 1) / (weights[1].sum() + 1)))
        for rule in patterns.T:
            good, bad = ((n := np.bincount(rule, w, minlength=3) + 1) / n.sum() for w in weights)
            good[BAD] = min(good[BAD], bad[BAD] / FAULT_RATIO)
            odds += np.log(good / bad)[rule]
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two buckets for each distinct word, texts as places among the words, and text ends.

    The buckets are the word's own and the one of its shape: its runs of
    capitals, letters, digits and other signs.
    """
    from xxhash import xxh64_intdigest

    raw, codes, ends, distinct = hashed_words(texts, lower=False, with_words=True)
    shapes = [w.translate(SHAPES) for w in distinct]
    shapes = [bytes(c for i, c in enumerate(s) if not i or s[i - 1] != c) for s in shapes] + [b""]
    shape = np.fromiter(map(xxh64_intdigest, shapes, repeat(5)), np.uint64, len(shapes))
    return np.stack([raw % np.uint64(BUCKETS), shape % np.uint64(BUCKETS)], axis=1).astype(np.int64), codes, ends


def repeated_share(codes: np.ndarray, ends: np.ndarray, kinds: int) -> np.ndarray:
    """Share of each text's words that it had before."""
    lengths = np.diff(ends, prepend=0)
    row = np.repeat(np.arange(len(ends)), lengths)
    distinct = np.bincount(np.unique(row * kinds + codes) // kinds, minlength=len(ends))
    return 1 - distinct / lengths


def document_features(repeated: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Two buckets for each text: its share of repeated words in tenths, and the bit length of its word count."""
    return np.stack([BUCKETS + np.round(10 * repeated), BUCKETS + 11 + np.log2(np.diff(ends, prepend=0))], axis=1).astype(int)


SHAPES = bytes(65 if 65 <= c <= 90 else 97 if 97 <= c <= 122 or c >= 128 else 48 if 48 <= c <= 57 else c for c in range(256))


def judge_quality(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, rule_score, score, kept``: chance of being good by the rules' votes and by the scorer, and the verdict.

    Every document counts in the estimates and trains the scorer: each task
    learns from its own documents, and the tasks' weights are averaged by their
    number of documents.  A null text counts as empty.  Null and repeated keys
    each keep their row.  Other columns are ignored.
    """
    rows = df.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, own in slices(batch.column("text")):
                hashes, codes, ends = hashed_words(own, lower=False)
                patterns, counts = np.unique(votes(own, ends, repeated_share(codes, ends, len(hashes))), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(patterns.tolist(), pa.list_(pa.int64())), pa.array(counts)], ["votes", "n"])

    # At most three to the number of rules come back, whatever the number of documents.
    found = rows.mapInArrow(vote, "votes array<long>, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    belief = fit_rules(np.array([r.votes for r in found]), np.array([r.n for r in found])) if found else []
    chances = {tuple(r.votes): float(b) for r, b in zip(found, belief)}

    def beliefs(texts: pa.Array, ends: np.ndarray, repeated: np.ndarray) -> np.ndarray:
        return np.array([chances[tuple(v)] for v in votes(texts, ends, repeated).tolist()])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, squares, documents = np.zeros(SLOTS), np.full(SLOTS, 1e-6), 0
        for batch in batches:
            for _, _, own in slices(batch.column("text")):
                buckets, codes, ends = word_features(own)
                repeated, begin, examples = repeated_share(codes, ends, len(buckets)), 0, []
                for goal, end, whole in zip(beliefs(own, ends, repeated), ends.tolist(), document_features(repeated, ends)):
                    at, times = np.unique(buckets[codes[begin:end]], return_counts=True)
                    examples.append((np.append(at, whole), np.append(times / times.sum(), [1.0, 1.0]), goal))
                    begin = end
                for at, share, goal in examples * PASSES:
                    slope = share * (1 / (1 + np.exp(-np.clip(weights[at] @ share, -30, 30))) - goal)
                    squares[at] += slope * slope
                    weights[at] -= LEARNING_RATE * slope / np.sqrt(squares[at])
            documents += len(batch)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used] * documents)], ["bucket", "weight"])

    learned = rows.mapInArrow(train, "bucket long, weight double").groupBy("bucket").agg(F.sum("weight").alias("weight"))
    learned = settle(learned, new_folder(df.sparkSession, "weights"))
    weights = np.zeros(SLOTS)
    for r in learned.collect():  # one number a bucket
        weights[r.bucket] = r.weight
    weights /= max(1, sum(r.n for r in found))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, own in slices(batch.column("text")):
                buckets, codes, ends = word_features(own)
                lengths, repeated = np.diff(ends, prepend=0), repeated_share(codes, ends, len(buckets))
                total = np.add.reduceat(weights[buckets].mean(axis=1)[codes], ends - lengths) / lengths
                score = 1 / (1 + np.exp(-(total + weights[document_features(repeated, ends)].sum(axis=1))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, stop - start), pa.array(beliefs(own, ends, repeated)), pa.array(score), pa.array(score >= 0.5)],
                    ["id", "rule_score", "score", "kept"])

    return rows.mapInArrow(judge, f"id {kind}, rule_score double, score double, kept boolean").withColumnRenamed("id", key)
