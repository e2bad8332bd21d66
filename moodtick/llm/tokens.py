"""Token ids of whole texts, with each distinct word encoded once per task."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: Text handled at once, and words remembered between slices; neither changes the ids.
SLICE_BYTES = 16 << 20
REMEMBERED_WORDS = 600_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, pa.Array]]:
    """Row ranges of a text column that hold about ``limit`` bytes each, one row at least, with their texts."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        # Copied, as string functions of Arrow misread columns that start inside another one.
        yield start, stop, texts.take(pa.array(np.arange(start, stop)))
        start = stop


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the ranges ``start .. start + length``, range after range."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return np.empty(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Such a tokenizer gives a text the ids of its words in turn, so each distinct
    word is encoded once and looked up afterwards.  A full stop or comma after a
    letter starts a piece of its own in these vocabularies, and letter case does
    not matter, so words are lower-cased and parted there before the lookup.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        counts, flat = np.empty(len(words), np.int64), []
        for at in range(0, len(words), 4096):
            part = self.tokenizer.encode_batch_fast(words[at:at + 4096], add_special_tokens=False)
            ids = [e.ids for e in part]
            counts[at:at + len(ids)] = [len(x) for x in ids]
            flat.append(np.fromiter(chain.from_iterable(ids), np.uint32))
        new, used = np.concatenate(flat), self.starts[-1]
        if used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids[:used], np.empty(max(used, 2 * len(new)), np.uint32)])
        self.ids[used:used + len(new)] = new
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        self.starts = np.concatenate([self.starts, used + np.cumsum(counts)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids end. A null text has none."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        plain = pc.ascii_lower(texts)
        marked = pc.match_substring(texts, "<|")
        if pc.any(marked).as_py():  # special tokens are spelled in lower case only
            plain = pc.if_else(marked, texts, plain)
        plain = pc.replace_substring_regex(plain, r"[\t-\r]", " ")
        plain = pc.replace_substring_regex(plain, r"([a-z])([.,])", r"\1 \2")
        words = pc.split_pattern(plain, " ")
        coded = words.flatten().dictionary_encode()
        if len(self.index) > self.remembered:
            self._forget()
        distinct = coded.dictionary.to_pylist()
        if missing := [w for w in distinct if w not in self.index]:
            self._learn(missing)
        known = np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct))
        codes = coded.indices.to_numpy(zero_copy_only=False)
        starts, lengths = self.starts[known][codes], np.diff(self.starts)[known][codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(pc.list_value_length(words))]
        return self.ids[gather(starts, lengths)], ends


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this worker process, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def encoded_documents(texts: pa.Array, path: str, end_id: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and ids, with the end id, of each text of a column."""
    for start, _, part in slices(texts):
        ids, ends = encoder(path).encode(part)
        at = 0
        for row, end in enumerate(ends.tolist(), start):
            yield row, np.append(ids[at:end], np.uint32(end_id))
            at = end
