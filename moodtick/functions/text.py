"""Column expressions over text.

Java regular expressions differ from Python's string methods in which
characters count as white space, so the classes used here are spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.split() and str.strip() treat as white space:
# ASCII tab to carriage return, the four information separators, space, NEL,
# no-break space, Ogham space, the en quad to hair space block, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.  The zero-width space is not white space.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)
NON_WHITESPACE_CLASS = "[^" + WHITESPACE_CLASS[1:]
# The same characters, for functions that take them as they are.
WHITESPACE_CHARS = "\t\n\x0B\f\r\x1C\x1D\x1E\x1F \x85\xA0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202F\u205F\u3000"

# ASCII punctuation, the set Python's string.punctuation holds, as a class.
PUNCTUATION_CLASS = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""

# Tweet cleaning: a mention, a link (word characters, "://", then non-space) or, as the group, a word
# of ASCII letters and digits.  The leftmost match wins, alternatives tried in this order.  Matches
# give no character back, so each is looked at once.
_CLEAN_PATTERN = (
    r"@[0-9A-Za-z]++|(?=[0-9A-Za-z])(?U:\w++)://" + NON_WHITESPACE_CLASS + "++|([0-9A-Za-z]++)"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space, Python's str.strip() set."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def split_whitespace(c: Column | str) -> Column:
    """Split on runs of white space like Python's str.split(): no empty tokens."""
    stripped = strip_whitespace(c)
    return F.when(stripped.isNull(), F.lit(None)).when(
        stripped == "", F.array().cast("array<string>")
    ).otherwise(F.split(stripped, WHITESPACE_CLASS + "+"))


def clean_text(c: Column | str) -> Column:
    """Blank mentions, links and every non-alphanumeric character, collapse spaces.

    ``RT @bob_x: #BTC up 5%! https://t.co/a1`` becomes ``RT x BTC up 5``.
    Null stays null; text with nothing left becomes the empty string.
    """
    words = F.regexp_extract_all(_col(c), F.lit(_CLEAN_PATTERN), F.lit(1))
    return F.array_join(F.array_remove(words, ""), " ")


# The same punctuation as single characters, for cheap membership tests.
PUNCTUATION_CHARS = list("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def strip_punctuation(token: Column | str) -> Column:
    """Strip outer ASCII punctuation unless two characters or fewer would remain.

    The regular expression only runs on tokens that start or end with
    punctuation; most tokens are returned as they are after two set lookups.
    """
    t = _col(token)
    edged = F.substring(t, 1, 1).isin(PUNCTUATION_CHARS) | F.substring(t, -1, 1).isin(PUNCTUATION_CHARS)
    stripped = F.regexp_replace(t, f"^{PUNCTUATION_CLASS}+|{PUNCTUATION_CLASS}+$", "")
    return F.when(~edged, t).when(F.char_length(stripped) <= 2, t).otherwise(stripped)
