"""Path lookups into semi-structured values."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def json_field(value: Column | str, path: str, type_name: str) -> Column:
    """The value at ``path`` (e.g. ``$.quote.USD.price``) cast to ``type_name``; missing or mismatched is null.

    ``value`` is a variant column; a fractional number read as an integer type truncates.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.try_variant_get(v, path, type_name)


def exact_json(text: Column) -> Column:
    """The text as a variant; null unless it is exactly one JSON value, with nothing but white space around it.

    The parser ignores what follows a value.  So the text becomes the first of two
    elements of an array, and the second, a hash of the text, must be where it was
    put: text behind the value would hide it or move it, and no text holds its own
    hash.  Of repeated keys the last one counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    seal = F.xxhash64(text)
    sealed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    whole = (F.try_variant_get(sealed, "$[1]", "bigint") == seal) & F.try_variant_get(sealed, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(sealed, "$[0]", "variant"))
