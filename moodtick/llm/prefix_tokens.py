"""SentencePiece ids of whole texts by a table of last tokens, and texts back from ids.

In a vocabulary of the merge type, every prefix of a text has one last token: the
piece that ends there, and whose neighbour before it would stay apart from it.  An
automaton names the pieces that end at each character, a test of two neighbours
picks the right one, and the ids are then read off from the end.  The work is linear
in the length of the text, however long it is.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.llm.tokens import gather, slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Text handled at once, and pieces of text remembered between slices; neither changes the ids.
SLICE_BYTES = 4 << 20
REMEMBERED = 400_000
UNKNOWN = -1
#: Pairs of characters that most vocabularies never join: before a space, and between letters and other marks.
BORDERS = (f"([^{SPACE}])({SPACE})", rf"(\p{{L}})([^\p{{L}}\p{{M}}{SPACE}])", rf"([^\p{{L}}\p{{M}}{SPACE}])(\p{{L}})")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PrefixEncoder:
    """Encodes and decodes with a SentencePiece model whose pieces come from merges."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(size)]
        normal = [i for i in range(size) if not special[i]]
        self.score = {self.pieces[i]: model.get_score(i) for i in normal}
        self.lengths = [len(p) for p in self.pieces]
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self.bytes)) or any(c not in self.score for p in self.score for c in p):
            raise ValueError("the model needs byte pieces, and each character of a piece as a piece of its own")
        # Where no piece reaches across, a text falls into parts that are encoded on their own.
        known = pa.array(list(self.score))
        self.borders = [b for b in BORDERS if not pc.any(pc.match_substring_regex(known, b)).as_py()]
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, list[int]] = {}
        self.merges = {i: merges for i in normal if (merges := self._merges(self.pieces[i]))}
        self.automaton = ahocorasick.Automaton()
        for i in self.merges:
            self.automaton.add_word(self.pieces[i], (i, self.lengths[i] - 1))
        self.automaton.make_automaton()

        surface = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i) else p.replace(SPACE, " ").encode()
                   for i, p in enumerate(self.pieces)]
        for b, i in enumerate(self.bytes):
            surface[i] = bytes([b])
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_lengths = np.array([len(s) for s in surface])
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths
        self.silent = np.array([model.is_control(i) for i in range(size)])
        self.leads = np.array([p.startswith(SPACE) and not s for p, s in zip(self.pieces, special)])
        self.adds_space = model.normalize("a").startswith(SPACE)

    def _merges(self, piece: str) -> list[tuple[float | None, str, str]]:
        """How a piece comes about: its outer symbols at each step, with the score of the merge that follows."""
        parts, steps = list(piece), []
        while True:
            pairs = [(self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            score, at = max(pairs, default=(None, 0))
            steps.append((score, parts[0], parts[-1]))
            if score is None:
                return steps if len(parts) == 1 else []
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]

    def _stay_apart(self, before: int, token: int) -> bool:
        """Whether two neighbouring pieces come about without a merge across their border."""
        if before == UNKNOWN:
            return True
        left, right = self.merges[before], self.merges[token]
        i = j = 0
        while True:
            (first, _, x), (second, y, _) = left[i], right[j]
            across = self.score.get(x + y)
            # Better scores merge first, and the leftmost of equal ones.
            if across is not None and (first is None or across > first) and (second is None or across >= second):
                return False
            if first is None and second is None:
                return True
            if second is None or first is not None and first >= second:
                i += 1
            else:
                j += 1

    def part_ids(self, text: str) -> list[int]:
        """Ids of a normalised text or of a part of one."""
        apart, last = self.apart, [UNKNOWN] * len(text)
        for end, (token, back) in self.automaton.iter(text):
            if back < end:
                pair = last[end - back - 1], token
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self._stay_apart(*pair)
                if not fits:
                    continue
            last[end] = token
        ids, at = [], len(text) - 1
        while at >= 0:
            if (token := last[at]) != UNKNOWN:
                ids.append(token)
                at -= self.lengths[token]
            else:
                ids.extend(self.bytes[b] for b in reversed(text[at].encode()))
                at -= 1
        return ids[::-1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ends. A null text counts as empty."""
        plain = pa.array([self.model.normalize(t) if t else "" for t in texts.to_pylist()], pa.large_string())
        mark = next(c for c in map(chr, range(0xE000, 0x110000)) if not pc.any(pc.match_substring(plain, c)).as_py())
        for border in self.borders:
            plain = pc.replace_substring_regex(plain, border, rf"\1{mark}\2")
        parts = pc.split_pattern(plain, mark)
        coded = parts.flatten().dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        distinct = coded.dictionary.to_pylist()
        for part in distinct:
            if part not in self.known:
                self.known[part] = self.part_ids(part)
        found = [self.known[part] for part in distinct]
        flat, lengths = np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))
        codes = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(lengths[codes])])[np.cumsum(pc.list_value_length(parts))]
        return flat[gather((np.cumsum(lengths) - lengths)[codes], lengths[codes])], ends

    def decode(self, ids: np.ndarray) -> str:
        """The text of one sequence of ids. Bytes that are no UTF-8 become replacement characters, one each."""
        ids = ids.astype(np.int64)
        silent = self.silent[ids]
        # Bytes on both sides of a control id make no character together.
        runs = [self.surface[gather(self.surface_starts[run], self.surface_lengths[run])].tobytes()
                for run in np.split(ids, np.flatnonzero(silent))]
        text = "".join(run.decode(errors="replace-each") for run in runs)
        spoken = ids[~silent]
        return text[1:] if self.adds_space and len(spoken) and self.leads[spoken[0]] else text


codecs.register_error("replace-each", lambda fault: ("�" * (fault.end - fault.start), fault.end))


_encoders: dict[str, PrefixEncoder] = {}


def encoder(path: str) -> PrefixEncoder:
    """The encoder of this worker process, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = PrefixEncoder(path)
    return _encoders[path]


def encode_texts(df: DataFrame, model: str, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """``key, n_tokens, ids`` of each text, and ``decoded``, the text read back from its ids, if asked for.

    ``ids`` holds little-endian unsigned 32-bit integers, begin and end id
    included.  A null text counts as empty: it has those two ids.  Rows are
    encoded one by one, so repeated rows and null keys stay, and other columns
    are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        begin, end = np.array([own.model.bos_id()], np.uint32), np.array([own.model.eos_id()], np.uint32)
        for batch in batches:
            for start, stop, part in slices(batch.column(1), SLICE_BYTES):
                ids, ends = own.encode(part)
                rows = [np.concatenate([begin, ids[a:b], end]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
                columns = [batch.column(0).slice(start, stop - start), pa.array([len(r) for r in rows], pa.int64()),
                           pa.array([r.tobytes() for r in rows], pa.binary())]
                if decoded:
                    columns.append(pa.array([own.decode(r) for r in rows], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["key", "n_tokens", "ids"] + ["decoded"] * decoded
    kind = df.select(F.col(key)).schema[0].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, ids binary" + ", decoded string" * decoded
    return df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(encode, schema).withColumnRenamed("key", key)


def decode_ids(df: DataFrame, model: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key, text`` of each row of ids in the form of ``encode_texts``. Null ids give a null text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if b is None else encoder(model).decode(np.frombuffer(b, np.uint32)) for b in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["key", "text"])

    kind = df.select(F.col(key)).schema[0].dataType.simpleString()
    return df.select(F.col(key).alias("key"), F.col(ids).alias("ids")).mapInArrow(
        decode, f"key {kind}, text string").withColumnRenamed("key", key)
