"""Language-model scores of texts from an Elias-Fano trie of word pairs.

The model is a bigram model with a Dirichlet prior: the probability of a word
behind another is its count there, drawn towards its probability anywhere.  All
unknown words share one probability, the share of words seen once.

The first level of the trie is the vocabulary.  The second holds, for each word,
the words seen behind it and their quantised probabilities.  Both lie in files
of bounded size, split by hash and memory-mapped where they are used.  Word pairs
are counted where the texts are, and only distinct pairs travel to build the
second level.  Texts are looked up in the first level as they are read, and their
word pairs travel to tasks that look them up in one part of the second level.  A
very common pair is dealt to several such tasks, and none holds more than a block
of pairs at once.  What a task finds goes back in one packet for each slice of
texts, and is added up there.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.llm.elias_fano import EliasFano
from moodtick.llm.storage import file_system, new_folder, settle, write_new
from moodtick.llm.tokens import slices

#: Bytes of text for each part of a level.
PART_BYTES = 32 << 20
#: Weight of the prior, in words.
PRIOR = 200.0
#: Steps of a stored log10 probability.
STEPS = 4096
END = np.uint64(1)
#: What travels to a lookup: pairs of word ids, and for each text there its number of pairs and its place in its slice.
BLOBS = ("contexts", "words", "lengths", "places")
#: What comes back: what is known of a slice's texts, or sums of scores for some of them.
PACKETS = {"slice": "binary", "texts": "binary", "places": "binary", "sums": "binary"}
SEED = 11
#: Pairs that travel together at most, and bytes of word ids looked up at once, or little more.
MOST_PAIRS = 1 << 16
BLOCK_BYTES = 4 << 20
#: Bytes of text in a slice whose word pairs travel together.
SLICE_BYTES = 8 << 20


def hashed_words(texts: pa.Array, lower: bool = True, with_words: bool = False) -> tuple:
    """Hashes of the distinct words of some texts, the texts as places in them, and where each text ends.

    Letters A-Z are lower-cased, if asked, and words parted by ASCII white space; each text ends with a mark of
    its own, the last of the distinct words.  ``with_words`` adds the other distinct words.
    """
    from xxhash import xxh64_intdigest

    plain = pc.fill_null(texts, "").cast(pa.large_string())
    plain = pc.replace_substring_regex(pc.ascii_lower(plain) if lower else plain, r"[\t-\r]", " ")
    lists = pc.split_pattern(plain, " ")
    coded = lists.flatten().dictionary_encode()
    words = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.append(np.fromiter(map(xxh64_intdigest, words, repeat(SEED)), np.uint64, len(words)), END)
    codes, pieces = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.cumsum(pc.list_value_length(lists))
    real = codes != pc.index(coded.dictionary, "").as_py()
    ends = np.concatenate([[0], np.cumsum(real)])[pieces]
    found = hashes, np.insert(codes[real], ends, len(words)), ends + np.arange(1, len(ends) + 1)
    return (*found, words) if with_words else found


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def _mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    fs, path = file_system(folder)
    if fs.type_name == "local":
        return np.memmap(f"{path}/{name}", dtype, "r")
    with fs.open_input_file(f"{path}/{name}") as source:
        return np.frombuffer(source.read_buffer(), dtype)


class Vocabulary:
    """The first level: hashes in order and counts, a file for each part. A word's id is its place among all."""

    def __init__(self, folder: str, files: list[tuple[int, str, int]], parts: int, tokens: int, singles: int):
        self.parts, self.tokens = parts, tokens
        self.names, self.first = {}, {}
        self.starts, self.order, at = [], [], 0
        for part, name, size in sorted(files):
            self.names[part], self.first[part] = _mapped(folder, name, "<u8").reshape(2, -1), at
            self.starts.append(at)
            self.order.append(part)
            at += size
        self.size = at
        self.unknown = max(singles, 1) / (tokens + 1)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id and count of each word; an unknown word has the id behind the last, and count 0."""
        ids, counts, parts = np.full(len(hashes), self.size, np.int64), np.zeros(len(hashes), np.int64), part_of(hashes, self.parts)
        for part in np.unique(parts):
            if part in self.names:
                rows, (keys, own) = np.flatnonzero(parts == part), self.names[part]
                at = np.minimum(np.searchsorted(keys, hashes[rows]), len(keys) - 1)
                hit = keys[at] == hashes[rows]
                ids[rows[hit]], counts[rows[hit]] = at[hit] + self.first[part], own[at[hit]]
        return ids, counts

    def counts(self, ids: np.ndarray) -> np.ndarray:
        counts, files = np.zeros(len(ids), np.int64), np.searchsorted(self.starts, ids, side="right") - 1
        for i, part in enumerate(self.order):
            rows = np.flatnonzero((files == i) & (ids < self.size))
            counts[rows] = self.names[part][1][ids[rows] - self.first[part]]
        return counts

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Share of a word anywhere."""
        return np.where(counts > 0, (1 - self.unknown) * counts / max(self.tokens, 1), self.unknown)


class PairTrie:
    """One part of the second level: contexts, pointers to their successors, successors and quantised scores."""

    def __init__(self, words: np.ndarray):
        self.universe = int(words[0])
        self.contexts, rest = EliasFano.read(words[1:])
        self.pointers, rest = EliasFano.read(rest)
        self.successors, rest = EliasFano.read(rest)
        self.codes = rest.view("<u2")

    @staticmethod
    def build(contexts: np.ndarray, words: np.ndarray, scores: np.ndarray, universe: int) -> list[np.ndarray]:
        """File contents for distinct pairs in order. A successor counts from its context's own base, so that all rise."""
        distinct, first = np.unique(contexts, return_index=True)
        place = np.repeat(np.arange(len(distinct)), np.diff([*first, len(contexts)]))
        levels = [EliasFano.build(distinct.astype(np.uint64), universe),
                  EliasFano.build(np.append(first, len(contexts)).astype(np.uint64), len(contexts) + 1),
                  EliasFano.build((place * universe + words).astype(np.uint64), len(distinct) * universe)]
        codes = np.zeros(-(-len(scores) // 4) * 4, "<u2")
        codes[:len(scores)] = np.minimum(np.round(-scores * STEPS), 65_535)
        return [np.array([universe], "<u8"), *[p for level in levels for p in level.parts()], codes]

    def find(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of each pair, and whether the trie has it."""
        place, known = self.contexts.successor(contexts.astype(np.uint64))
        scores, rows = np.zeros(len(contexts)), np.flatnonzero(known)
        place = place[rows]
        start, stop = (self.pointers.get(place + i).astype(np.int64) for i in (0, 1))
        at, found = self.successors.successor((place * self.universe + words[rows]).astype(np.uint64), start, stop)
        scores[rows[found]] = self.codes[at[found]] / -STEPS
        known[rows[~found]] = False
        return scores, known


def score_texts(df: DataFrame, training: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score whole texts with a model learned from the rows for which the SQL expression ``training`` holds.

    Returns ``key, trained, n_tokens, n_known, train_tokens, base_score, score``:
    tokens with the end mark, those known from training, training tokens, and the
    log10 probability of the text by single words with one added to each count,
    and by the model.  The model counts all training rows and scores all rows.

    A null text is its end mark alone.  Null and repeated keys each keep their
    row.  Without training rows, every word is unknown.  Other columns are ignored.
    More than 4 billion distinct words are refused.
    """
    folder = new_folder(df.sparkSession, "ngrams")
    rows = df.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"),
                     F.coalesce(F.expr(training), F.lit(False)).alias("trained"))
    kinds = {"id": rows.schema["id"].dataType.simpleString().replace("bigint", "long"), "trained": "boolean",
             "n_tokens": "long", "n_known": "long", "base_score": "double"}
    travelling = {"slice": "binary", "texts": "binary", "part": "long", "piece": "long", **dict.fromkeys(BLOBS, "binary")}
    parts = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").filter(batch.column("trained"))
            for _, _, own in slices(texts):
                hashes, codes, _ = hashed_words(own)
                counts, part = np.bincount(codes, minlength=len(hashes)), part_of(hashes, parts)
                for pieces in _dealt(part, {"hashes": hashes, "counts": counts.astype("<u4")}):
                    yield _batch({"part": "long", "hashes": "binary", "counts": "binary"}, 1, pieces)

    def keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, counts in _gathered(batches, ("hashes", "counts")):
            keys, place = np.unique(np.concatenate([np.frombuffer(h, "<u8") for h in hashes]), return_inverse=True)
            totals = np.bincount(place, np.concatenate([np.frombuffer(c, "<u4") for c in counts])).astype("<u8")
            keys, totals = keys[totals > 0], totals[totals > 0]
            if len(keys):
                fs, path = file_system(folder)
                name = f"words-{uuid.uuid4().hex}"
                write_new(fs, f"{path}/{name}", [keys.tobytes(), totals.tobytes()])
                yield pa.RecordBatch.from_pylist([{"part": int(part_of(keys[:1], parts)[0]), "file": name, "size": len(keys), "tokens": int(totals.sum()),
                                                   "singles": int((totals == 1).sum())}])

    counted = rows.where("trained").mapInArrow(count_words, "part long, hashes binary, counts binary")
    files = settle(counted.repartition("part").sortWithinPartitions("part").mapInArrow(
        keep_words, "part long, file string, size long, tokens long, singles long"), f"{folder}/words").collect()
    tokens, singles = sum(f.tokens for f in files), sum(f.singles for f in files)
    if sum(f.size for f in files) >= 2**32 - 1:
        raise ValueError("word ids of 32 bits hold fewer than 2**32 - 1 distinct words")
    level = folder, [(f.part, f.file, f.size) for f in files], parts, tokens, singles

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*level)
        for batch in batches:
            for _, _, own in slices(batch.column("text")):
                hashes, codes, ends = hashed_words(own)
                pairs, counts = np.unique(_joined(*_neighbours(vocabulary, vocabulary.find(hashes)[0][codes], ends)), return_counts=True)
                for pieces in _dealt(part_of(pairs, parts), {"pairs": pairs, "counts": counts.astype("<u4")}):
                    yield _batch({"part": "long", "pairs": "binary", "counts": "binary"}, 1, pieces)

    def keep_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*level)
        for pairs, counts in _gathered(batches, ("pairs", "counts")):
            pairs, place = np.unique(np.concatenate([np.frombuffer(p, "<u8") for p in pairs]), return_inverse=True)
            seen = np.bincount(place, np.concatenate([np.frombuffer(c, "<u4") for c in counts]))
            contexts, words = _parted(pairs)
            prior, whole = _prior(vocabulary, contexts, words)
            fs, path = file_system(folder)
            name = f"pairs-{uuid.uuid4().hex}"
            write_new(fs, f"{path}/{name}", [p.tobytes() for p in PairTrie.build(
                contexts, words, np.log10((seen + prior) / whole), vocabulary.size + 1)])
            yield pa.RecordBatch.from_pylist([{"part": int(part_of(pairs[:1], parts)[0]), "file": name}])

    counted = rows.where("trained").select("text").mapInArrow(count_pairs, "part long, pairs binary, counts binary")
    tries = {f.part: f.file for f in settle(counted.repartition("part").sortWithinPartitions("part").mapInArrow(
        keep_pairs, "part long, file string"), f"{folder}/pairs").collect()}

    def pair_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*level)
        for batch in batches:
            for start, stop, texts in slices(batch.column("text"), SLICE_BYTES):
                part, number = batch.slice(start, stop - start), batch.column("number")[start].as_py()
                own_slice = [number.to_bytes(8, "big")]
                hashes, codes, ends = hashed_words(texts)
                ids, counts = vocabulary.find(hashes)
                known, lengths = (counts > 0)[codes], np.diff(ends, prepend=0)
                base, first = np.log10((counts + 1) / (tokens + vocabulary.size + 1))[codes], ends - lengths
                texts = pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("trained"), pa.array(lengths), pa.array(np.add.reduceat(known.astype(np.int64), first)),
                     pa.array(np.add.reduceat(base, first))], list(kinds))
                yield _batch(travelling, 1, {"slice": own_slice, "texts": [_written(texts)], "part": [-1], "piece": [number]})
                before, words = _neighbours(vocabulary, ids[codes], ends)
                for pieces in dealt_pairs(before, words, np.repeat(np.arange(len(part)), lengths), parts):
                    places, own = np.unique(np.frombuffer(pieces.pop("rows")[0], np.int64), return_counts=True)
                    yield _batch(travelling, 1, pieces | {
                        "slice": own_slice, "lengths": [own.astype("<u4").tobytes()], "places": [places.astype("<u4").tobytes()]})

    def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*level)

        def pairs_only() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = pc.less(batch.column("part"), 0)
                told.append(batch.filter(texts))
                yield batch.filter(pc.invert(texts))

        def passed_on() -> Iterator[pa.RecordBatch]:
            while told:
                own = told.pop()
                yield _batch(PACKETS, len(own), {name: own.column(name) for name in ("slice", "texts")})

        told: list[pa.RecordBatch] = []
        opened, trie = None, None
        for *columns, numbers in _gathered(pairs_only(), (*BLOBS, "slice"), BLOCK_BYTES):
            sizes = [b.size // 4 for b in columns[2]]
            contexts, words, lengths, places = (np.concatenate([np.frombuffer(b, "<u4") for b in column]) for column in columns)
            pairs, place = np.unique(_joined(contexts, words), return_inverse=True)
            contexts, words = _parted(pairs)
            prior, whole = _prior(vocabulary, contexts, words)
            scores = np.log10(prior / whole)
            if name := tries.get(int(part_of(pairs[:1], parts)[0])):
                if name != opened:
                    opened, trie = name, PairTrie(_mapped(folder, name, "<u8"))
                found, known = trie.find(contexts, words)
                scores = np.where(known, found, scores)
            sums = np.add.reduceat(scores[place], np.cumsum(lengths, dtype=np.int64) - lengths)
            cuts = np.cumsum(sizes)[:-1]
            yield from passed_on()
            yield _batch(PACKETS, len(sizes), {"slice": [n.to_pybytes() for n in numbers], "places": [p.tobytes() for p in np.split(places, cuts)],
                                               "sums": [p.tobytes() for p in np.split(sums, cuts)]})
        yield from passed_on()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts of each slice with their sums; a slice's texts come before its packets."""
        texts, scores = None, None
        for batch in batches:
            for own, places, sums in zip(*(batch.column(name) for name in ("texts", "places", "sums"))):
                if own.is_valid:
                    if texts:
                        yield texts.append_column("score", pa.array(scores))
                    texts = pa.ipc.open_stream(own.as_buffer()).read_next_batch()
                    scores = np.zeros(len(texts))
                else:
                    scores[np.frombuffer(places.as_buffer(), "<u4")] += np.frombuffer(sums.as_buffer(), "<f8")
        if texts:
            yield texts.append_column("score", pa.array(scores))

    # The number of its first text stands for a slice on the way; it depends on the files alone.
    numbered = rows.withColumn("number", F.monotonically_increasing_id())
    paired = numbered.mapInArrow(pair_words, _ddl(travelling))
    packets = paired.repartition("part", "piece").sortWithinPartitions("part").mapInArrow(score_pairs, _ddl(PACKETS))
    scored = packets.repartition("slice").sortWithinPartitions("slice", F.asc_nulls_first("places"), "sums").mapInArrow(
        add_up, _ddl({**kinds, "score": "double"}))
    return scored.select(F.col("id").alias(key), "trained", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def _written(batch: pa.RecordBatch) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def _neighbours(vocabulary: Vocabulary, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word, and the words. The end mark stands before a text."""
    before = np.roll(words, 1)
    before[np.concatenate([[0], ends[:-1]])] = vocabulary.find(np.array([END]))[0][0]
    return before, words


def _joined(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return contexts.astype(np.uint64) << np.uint64(32) | words.astype(np.uint64)


def _parted(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(2**32 - 1)).astype(np.int64)


def _prior(vocabulary: Vocabulary, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prior count of each pair, and the count of its context with the prior's weight."""
    return PRIOR * vocabulary.probability(vocabulary.counts(words)), vocabulary.counts(contexts) + PRIOR


def dealt_pairs(contexts: np.ndarray, words: np.ndarray, rows: np.ndarray, parts: int) -> Iterator[dict[str, list]]:
    """Word pairs by the part that knows them, in numbered pieces of at most twice an even share.

    Each piece may go to a task of its own, so a very common pair fills none.
    """
    most = min(MOST_PAIRS, max(64, 2 * len(words) // parts))
    columns = {"contexts": contexts.astype("<u4"), "words": words.astype("<u4"), "rows": rows}
    return _dealt(part_of(_joined(contexts, words), parts), columns, most)


def _ddl(kinds: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in kinds.items())


def _batch(kinds: dict[str, str], size: int, columns: dict) -> pa.RecordBatch:
    """A batch of these columns, with nulls for those not given."""
    types = {"long": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string(), "int": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array(columns[name], types[kind]) if name in columns and not isinstance(columns[name], pa.Array)
                                       else columns.get(name, pa.nulls(size, types[kind])) for name, kind in kinds.items()], list(kinds))


def _dealt(part: np.ndarray, columns: dict[str, np.ndarray], most: int | None = None) -> Iterator[dict[str, list]]:
    """The values of each part, in their order, as bytes, in pieces of ``most`` values."""
    order = np.argsort(part.astype(np.uint16) if part.max(initial=0) < 65_536 else part, kind="stable")
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part[order])) + 1, [len(part)]])
    columns = {name: values[order] for name, values in columns.items()}
    for start, stop in zip(cuts.tolist(), cuts[1:].tolist()):
        for piece, at in enumerate(range(start, stop, most or max(1, stop - start))):
            end = min(stop, at + most) if most else stop
            yield {"part": [int(part[order[at]])], "piece": [piece], **{n: [v[at:end].tobytes()] for n, v in columns.items()}}


def _gathered(batches: Iterator[pa.RecordBatch], names: tuple[str, ...], limit: float = float("inf")) -> Iterator[list[list[pa.Buffer]]]:
    """For each part, in batches sorted by it, all its byte strings of each column, or those that reach ``limit`` bytes in the first."""
    part, held, size = None, [[] for _ in names], 0
    for batch in batches:
        for i, own in enumerate(batch.column("part").to_pylist()):
            if held[0] and (own != part or size >= limit):
                yield held
                held, size = [[] for _ in names], 0
            part = own
            for column, name in zip(held, names):
                column.append(batch.column(name)[i].as_buffer())
            size += held[0][-1].size
    if held[0]:
        yield held
