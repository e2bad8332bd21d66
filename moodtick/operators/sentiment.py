"""Lexicon- and rule-based sentiment scoring of text columns.

The method is the published VADER rule set (Hutto and Gilbert, ICWSM 2014):
a valence lexicon, booster and negation words within three tokens, capital
emphasis, a contrast rule for "but", punctuation emphasis and a normalised
compound score.  Here each row's text is scored where the row is:

1. single-code-point emoji are replaced by their descriptions;
2. the text is split into tokens, which are looked up in the lexicon;
3. the rules go over the tokens with a valence alone, each with the tokens ``-3 .. +2`` around it;
4. valences are added up in token order and turned into the four scores.

Batches of texts are scored together: what depends on a word alone is found once for each
different word, and each rule goes over the arrays of all tokens with a valence.
Scoring needs no shuffle or sort, and its work is linear in the length of the texts.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick.functions.text import WHITESPACE_CLASS, strip_whitespace
from moodtick.sources.lexicons import Lexicons

# Rule constants of the method: booster step up and down, capital emphasis,
# and the negation scalar.
BOOSTER_INCREMENT = 0.293
BOOSTER_DECREMENT = -0.293
CAPS_INCREMENT = 0.733
NEGATION_SCALAR = -0.74

# Punctuation emphasis: per "!" (at most four count), per "?" when two or
# three, and the flat amount for more question marks.
EXCLAMATION_STEP = 0.292
EXCLAMATION_CAP = 4
QUESTION_STEP = 0.18
QUESTION_FLAT = 0.96

# Normalisation constant of the compound score.
NORMALIZATION_ALPHA = 15.0

# Negation words of the method.
NEGATORS = [
    "aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt",
    "ain't", "aren't", "can't", "couldn't", "daren't", "didn't", "doesn't",
    "dont", "hadnt", "hasnt", "havent", "isnt", "mightnt", "mustnt", "neither",
    "don't", "hadn't", "hasn't", "haven't", "isn't", "mightn't", "mustn't",
    "neednt", "needn't", "never", "none", "nope", "nor", "not", "nothing", "nowhere",
    "oughtnt", "shant", "shouldnt", "uhuh", "wasnt", "werent",
    "oughtn't", "shan't", "shouldn't", "uh-uh", "wasn't", "weren't",
    "without", "wont", "wouldnt", "won't", "wouldn't", "rarely", "seldom", "despite",
]

# Booster and dampener words (degree adverbs) with their step.
BOOSTERS = {
    "absolutely": BOOSTER_INCREMENT, "amazingly": BOOSTER_INCREMENT, "awfully": BOOSTER_INCREMENT,
    "completely": BOOSTER_INCREMENT, "considerable": BOOSTER_INCREMENT, "considerably": BOOSTER_INCREMENT,
    "decidedly": BOOSTER_INCREMENT, "deeply": BOOSTER_INCREMENT, "effing": BOOSTER_INCREMENT,
    "enormous": BOOSTER_INCREMENT, "enormously": BOOSTER_INCREMENT,
    "entirely": BOOSTER_INCREMENT, "especially": BOOSTER_INCREMENT, "exceptional": BOOSTER_INCREMENT,
    "exceptionally": BOOSTER_INCREMENT,
    "extreme": BOOSTER_INCREMENT, "extremely": BOOSTER_INCREMENT,
    "fabulously": BOOSTER_INCREMENT, "flipping": BOOSTER_INCREMENT, "flippin": BOOSTER_INCREMENT,
    "frackin": BOOSTER_INCREMENT, "fracking": BOOSTER_INCREMENT,
    "fricking": BOOSTER_INCREMENT, "frickin": BOOSTER_INCREMENT, "frigging": BOOSTER_INCREMENT,
    "friggin": BOOSTER_INCREMENT, "fully": BOOSTER_INCREMENT,
    "fuckin": BOOSTER_INCREMENT, "fucking": BOOSTER_INCREMENT, "fuggin": BOOSTER_INCREMENT,
    "fugging": BOOSTER_INCREMENT,
    "greatly": BOOSTER_INCREMENT, "hella": BOOSTER_INCREMENT, "highly": BOOSTER_INCREMENT,
    "hugely": BOOSTER_INCREMENT,
    "incredible": BOOSTER_INCREMENT, "incredibly": BOOSTER_INCREMENT, "intensely": BOOSTER_INCREMENT,
    "major": BOOSTER_INCREMENT, "majorly": BOOSTER_INCREMENT, "more": BOOSTER_INCREMENT,
    "most": BOOSTER_INCREMENT, "particularly": BOOSTER_INCREMENT,
    "purely": BOOSTER_INCREMENT, "quite": BOOSTER_INCREMENT, "really": BOOSTER_INCREMENT,
    "remarkably": BOOSTER_INCREMENT,
    "so": BOOSTER_INCREMENT, "substantially": BOOSTER_INCREMENT,
    "thoroughly": BOOSTER_INCREMENT, "total": BOOSTER_INCREMENT, "totally": BOOSTER_INCREMENT,
    "tremendous": BOOSTER_INCREMENT, "tremendously": BOOSTER_INCREMENT,
    "uber": BOOSTER_INCREMENT, "unbelievably": BOOSTER_INCREMENT, "unusually": BOOSTER_INCREMENT,
    "utter": BOOSTER_INCREMENT, "utterly": BOOSTER_INCREMENT,
    "very": BOOSTER_INCREMENT,
    "almost": BOOSTER_DECREMENT, "barely": BOOSTER_DECREMENT, "hardly": BOOSTER_DECREMENT,
    "just enough": BOOSTER_DECREMENT,
    "kind of": BOOSTER_DECREMENT, "kinda": BOOSTER_DECREMENT, "kindof": BOOSTER_DECREMENT,
    "kind-of": BOOSTER_DECREMENT,
    "less": BOOSTER_DECREMENT, "little": BOOSTER_DECREMENT, "marginal": BOOSTER_DECREMENT,
    "marginally": BOOSTER_DECREMENT,
    "occasional": BOOSTER_DECREMENT, "occasionally": BOOSTER_DECREMENT, "partly": BOOSTER_DECREMENT,
    "scarce": BOOSTER_DECREMENT, "scarcely": BOOSTER_DECREMENT, "slight": BOOSTER_DECREMENT,
    "slightly": BOOSTER_DECREMENT, "somewhat": BOOSTER_DECREMENT,
    "sort of": BOOSTER_DECREMENT, "sorta": BOOSTER_DECREMENT, "sortof": BOOSTER_DECREMENT,
    "sort-of": BOOSTER_DECREMENT,
}

# Idioms and phrases holding lexicon words, with the valence that replaces
# the word's own.
SPECIAL_PHRASES = {
    "the shit": 3, "the bomb": 3, "bad ass": 1.5, "badass": 1.5, "bus stop": 0.0,
    "yeah right": -2, "kiss of death": -1.5, "to die for": 3,
    "beating heart": 3.1, "broken heart": -2.9,
}

SCORE_COLUMNS = ("neg", "neu", "pos", "compound")


# Words that rules name, as numbers. Any other word is 0, and a place outside the text is 1.
_NAMED = "no or nor never so this without doubt at very least but kind of".split()
_NUMBERS = {"": 1} | {w: i for i, w in enumerate(dict.fromkeys([*_NAMED, *" ".join([*SPECIAL_PHRASES, *BOOSTERS]).split()]), 2)}
OUTSIDE, NO, OR, NOR, NEVER, SO, THIS, WITHOUT, DOUBT, AT, VERY, LEAST, BUT, KIND, OF = (_NUMBERS[w] for w in ["", *_NAMED])


def _span(first, second, third=OUTSIDE):
    """One number for two or three words in a row, given by their numbers."""
    return (first * 1000 + second) * 1000 + third


def _phrases(values: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the phrases among ``values``, in order, and their values."""
    found = sorted((_span(*[_NUMBERS[w] for w in k.split()]), float(v)) for k, v in values.items() if " " in k)
    return np.array([k for k, _ in found]), np.array([v for _, v in found])


_IDIOMS, _BOOSTER_PHRASES = _phrases(SPECIAL_PHRASES), _phrases(BOOSTERS)


def _phrase_values(spans: np.ndarray, phrases: tuple[np.ndarray, np.ndarray], default: np.ndarray | float) -> np.ndarray:
    numbers, values = phrases
    i = np.minimum(np.searchsorted(numbers, spans), len(numbers) - 1)
    return np.where(numbers[i] == spans, values[i], default)


def distinct_texts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct non-null values of a text column, as column ``text``."""
    return df.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull()).distinct()


# ASCII runs stay whole; every other code point is its own piece.
_EMOJI_PIECES = re.compile(r"[\x00-\x7F]+|.", re.DOTALL)


def _replace_emoji(text: str, descriptions: dict[str, str]) -> str:
    """The text with each known emoji replaced by its description.

    A space goes before a description unless the text starts there or the
    previous character is a space; none goes after it.
    """
    if text.isascii() or descriptions.keys().isdisjoint(text):
        return text
    out, before = [], " "
    for piece in _EMOJI_PIECES.findall(text):
        known = descriptions.get(piece)
        out.append(piece if known is None else known if before.endswith(" ") else " " + known)
        before = piece
    return "".join(out)


def _punctuation_emphasis(text: str) -> float:
    questions = text.count("?")
    flat = 0.0 if questions < 2 else questions * QUESTION_STEP if questions <= 3 else QUESTION_FLAT
    return min(text.count("!"), EXCLAMATION_CAP) * EXCLAMATION_STEP + flat


def _strip_punctuation(token: str) -> str:
    """Strip outer ASCII punctuation unless two characters or fewer would remain."""
    stripped = token.strip(string.punctuation)
    return stripped if len(stripped) > 2 else token


@dataclass(frozen=True)
class _Tokens:
    """The tokens of a batch of texts one after the other, with three empty places around each text."""

    sizes: np.ndarray  # number of tokens of each text
    places: np.ndarray  # where each token is
    text: np.ndarray  # the text that each place belongs to; empty places have the number of texts
    distinct: list[str]  # the different tokens, after the empty one
    codes: np.ndarray  # which of them is at each place


def _tokenize(texts: list[str]) -> _Tokens:
    split = [t.split() for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    numbers = defaultdict(count(1).__next__)
    found = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64)
    text_of = np.repeat(np.arange(len(split)), sizes)
    places = np.arange(len(found)) + 3 * (text_of + 1)
    codes = np.zeros(len(found) + 3 * (len(split) + 1), np.int64)
    text = np.full(len(codes), len(split))
    codes[places], text[places] = found, text_of
    return _Tokens(sizes, places, text, ["", *map(_strip_punctuation, numbers)], codes)


def _rate(tokens: _Tokens, lexicon: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    """The places of the tokens that have a valence, in order, and their valences after all rules."""
    words = [t.lower() for t in tokens.distinct]
    own = [lexicon.get(w) for w in words]

    def placed(values: list) -> np.ndarray:
        return np.array(values)[tokens.codes]

    word = placed([_NUMBERS.get(w, 0) for w in words])
    rated = placed([v is not None for v in own])
    steps = placed([BOOSTERS.get(w, 0.0) for w in words])
    negates = placed([w in NEGATORS or "n't" in w for w in words])
    upper = placed([t != w and t == t.upper() for t, w in zip(tokens.distinct, words)])
    # Capitals count in texts where some tokens have them and others do not.
    mixed = np.bincount(tokens.text[upper], minlength=len(tokens.sizes)) < tokens.sizes
    loud = upper & np.append(mixed, False)[tokens.text]

    at = np.flatnonzero(rated & (steps == 0) & ~((word == KIND) & (np.roll(word, -1) == OF)))
    v = placed([x or 0.0 for x in own])[at]
    w, w1, w2, w_1, w_2, w_3 = (word[at + d] for d in (0, 1, 2, -1, -2, -3))

    # "no" before a lexicon word gives its own valence up; one or two words back, or three
    # back with "or"/"nor" in between, it negates.
    before = (w_1 == NO) | (w_2 == NO) | ((w_3 == NO) & ((w_1 == OR) | (w_1 == NOR)))
    v = np.where(before, v * NEGATION_SCALAR, np.where((w == NO) & rated[at + 1], 0.0, v))
    v = np.where(loud[at], v + np.where(v > 0, CAPS_INCREMENT, -CAPS_INCREMENT), v)

    so_1, so_2 = (w_1 == SO) | (w_1 == THIS), (w_2 == SO) | (w_2 == THIS)
    never = {1: False, 2: (w_2 == NEVER) & so_1, 3: ((w_3 == NEVER) & so_2) | so_1}
    no_doubt = {1: False, 2: (w_2 == WITHOUT) & (w_1 == DOUBT), 3: (w_3 == WITHOUT) & ((w_2 == DOUBT) | (w_1 == DOUBT))}
    for d, weight in {1: 1.0, 2: 0.95, 3: 0.9}.items():
        plain = (word[at - d] != OUTSIDE) & ~rated[at - d]
        step = steps[at - d]
        caps = np.where(loud[at - d] & (step != 0), np.where(v > 0, CAPS_INCREMENT, -CAPS_INCREMENT), 0.0)
        v = np.where(plain, v + (np.where(v < 0, -step, step) + caps) * weight, v)
        v = np.where(plain & never[d], v * 1.25, np.where(plain & negates[at - d] & ~np.asarray(no_doubt[d]), v * NEGATION_SCALAR, v))

    # Idioms and booster phrases count from the fourth token on, after a word without a valence; the first idiom in this order wins.
    back = [_span(w_3, w_2, w_1), _span(w_3, w_2), _span(w_2, w_1)]
    said = v
    for span in reversed([_span(w, w1, w2), _span(w, w1), _span(w_1, w), _span(w_2, w_1, w), back[2], back[0], back[1]]):
        said = _phrase_values(span, _IDIOMS, said)
    for span in back:
        said = said + _phrase_values(span, _BOOSTER_PHRASES, 0.0)
    v = np.where(plain, said, v)

    # "least" one back negates, unless it reads "at least" or "very least".
    v = np.where((w_1 == LEAST) & ~rated[at - 1] & (w_2 != AT) & (w_2 != VERY), v * NEGATION_SCALAR, v)
    # Halve before the first "but", one and a half times after it.
    buts = np.flatnonzero(word == BUT)[::-1]
    first_but = np.full(len(tokens.sizes) + 1, -1)
    first_but[tokens.text[buts]] = buts
    but = first_but[tokens.text[at]]
    return at, np.where((but < 0) | (at == but), v, v * np.where(at < but, 0.5, 1.5))


def _described(texts: pa.Array, descriptions: dict[str, str]) -> list[str]:
    """Texts with emoji described and without outer white space; a null is empty."""
    return [_replace_emoji(t or "", descriptions).strip() for t in texts.to_pylist()]


def _sums(texts: pa.Array, valences: dict[str, float], descriptions: dict[str, str]) -> pa.Array:
    """What scores are made of: a text's emphasis, its number of tokens, and its valences added up in token order."""
    cleaned = _described(texts, descriptions)
    tokens = _tokenize(cleaned)
    at, v = _rate(tokens, valences)

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(tokens.text[at], values, len(cleaned))

    columns = {"amp": np.array([_punctuation_emphasis(t) for t in cleaned], float), "n": tokens.sizes, "s": total(v),
               "p": total(np.where(v > 0, v + 1, 0.0)), "q": total(np.where(v < 0, v - 1, 0.0)), "z": tokens.sizes - total(v != 0)}
    return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns.values()], list(columns), mask=texts.is_null())


def with_scores(df: DataFrame, text_col: str, lex: Lexicons, names: dict[str, str] | None = None) -> DataFrame:
    """Append the four scores of ``text_col`` to every row of ``df`` (null text: null scores).

    ``names`` renames the score columns, e.g. ``{"neu": "neutral_score"}``.
    """
    names = names or {}
    valences, descriptions = lex.valences, lex.descriptions

    @F.arrow_udf("amp double, n double, s double, p double, q double, z double")
    def sums(texts: pa.Array) -> pa.Array:
        return _sums(texts, valences, descriptions)

    t = df.select("*", sums(F.make_valid_utf8(text_col)).alias("_sums"))
    amp, n, s, p, q, z = (F.col(f"_sums.{c}") for c in ("amp", "n", "s", "p", "q", "z"))
    t = t.select(*df.columns, n.alias("_n"), z.alias("_z"), F.when(s > 0, s + amp).when(s < 0, s - amp).otherwise(s).alias("_s"),
                 F.when(p > F.abs(q), p + amp).otherwise(p).alias("_p"), F.when(p < F.abs(q), q - amp).otherwise(q).alias("_q"))
    s, p, q, z = F.col("_s"), F.col("_p"), F.col("_q"), F.col("_z")
    total = p + F.abs(q) + z
    compound = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s / F.sqrt(s * s + F.lit(NORMALIZATION_ALPHA))))
    values = {"neg": F.round(F.abs(q / total), 3), "neu": F.round(F.abs(z / total), 3), "pos": F.round(F.abs(p / total), 3),
              "compound": F.round(compound, 4)}
    scores = F.struct(*[F.when(F.col("_n") > 0, v).when(F.col("_n") == 0, 0.0).alias(names.get(c, c)) for c, v in values.items()])
    # A generator keeps filters on scores above the scoring; else they would be copied into it.
    return t.select(*df.columns, F.inline_outer(F.array(scores)))


def score_texts(df: DataFrame, lex: Lexicons, text_col: str = "text") -> DataFrame:
    """``text, neg, neu, pos, compound`` for every distinct non-null text of ``df``."""
    return with_scores(distinct_texts(df, text_col), "text", lex)


def token_valences(df: DataFrame, lex: Lexicons, text_col: str = "text") -> DataFrame:
    """``text, position, token, valence``: every token of each distinct text with its valence in context (1-based positions)."""
    valences, descriptions = lex.valences, lex.descriptions

    @F.arrow_udf("array<struct<position: int, token: string, valence: double>>")
    def rows(texts: pa.Array) -> pa.Array:
        tokens = _tokenize(_described(texts, descriptions))
        at, v = _rate(tokens, valences)
        values = np.zeros(len(tokens.codes))
        values[at] = v
        ends = np.append(0, np.cumsum(tokens.sizes))
        positions = np.arange(1, ends[-1] + 1) - np.repeat(ends[:-1], tokens.sizes)
        found = pa.array(tokens.distinct, pa.string()).take(pa.array(tokens.codes[tokens.places]))
        table = [pa.array(positions, pa.int32()), found, pa.array(values[tokens.places])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(table, ["position", "token", "valence"]))

    texts = distinct_texts(df, text_col)
    found = texts.select("text", rows(F.make_valid_utf8("text")).alias("rows"))
    # A plain generator filters out empty lists before it, for which all texts would be rated once more.
    return found.select("text", F.inline_outer("rows")).where("position is not null")


# A sentence ends after a run of ".", "!" or "?" followed by white space or
# the end of the text, and at every line break.
_SENTENCE_END = r"([.!?]+)(?=" + WHITESPACE_CLASS + "|$)"
_LINE_BREAK = r"\r\n|[\n\r\x0B\f\x1C\x1D\x1E\x85\u2028\u2029]"
_SEPARATOR = "\u0000"


def split_sentences(text: Column) -> Column:
    """Array of sentences; end marks stay, white-space-only pieces are dropped."""
    marked = F.regexp_replace(text, _SENTENCE_END, "$1" + _SEPARATOR)
    marked = F.regexp_replace(marked, _LINE_BREAK, _SEPARATOR)
    pieces = F.split(marked, _SEPARATOR)
    return F.filter(pieces, lambda p: strip_whitespace(p) != "")


def document_sentiment(docs: DataFrame, id_col: str, text_col: str, lex: Lexicons) -> DataFrame:
    """Mean compound over the sentences of each document, four decimals.

    Output: ``<id_col>, sentences, compound``; documents without sentences give no row.
    """
    sentences = docs.select(
        F.col(id_col), F.explode(split_sentences(F.col(text_col))).alias("sentence")
    )
    scored = with_scores(sentences, "sentence", lex)
    return scored.groupBy(id_col).agg(
        F.count("*").cast("int").alias("sentences"),
        F.round(F.avg("compound"), 4).alias("compound"),
    )


def tag_sentiment(tags: DataFrame, id_col: str, tag_col: str, lex: Lexicons) -> DataFrame:
    """Mean compound over an item's distinct tags, each scored as a text of its own."""
    distinct_tags = tags.select(id_col, tag_col).where(F.col(tag_col).isNotNull()).distinct()
    scored = with_scores(distinct_tags, tag_col, lex)
    return scored.groupBy(id_col).agg(
        F.count("*").cast("int").alias("tags"),
        F.round(F.avg("compound"), 4).alias("compound"),
    )
