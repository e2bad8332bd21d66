"""Sentiment lexicons as tables.

Both lexicons arrive as text files landed one row per line (``line_no``,
``line``).  Fields are tab separated; when a key is on several lines the last
line wins, as it would when the file is loaded into a dictionary in order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.functions.text import strip_whitespace
from moodtick.operators.broadcast import is_small
from moodtick.sources.tables import read_table


def _fields(lines: DataFrame) -> DataFrame:
    parts = F.split(strip_whitespace(F.col("line")), "\t")
    return lines.select(
        F.col("line_no"),
        F.get(parts, 0).alias("f1"),
        F.get(parts, 1).alias("f2"),
    )


def parse_word_lexicon(lines: DataFrame) -> DataFrame:
    """``token, valence, line_no``: one row per distinct token, the last line winning.

    Tokens keep their case and inner spaces; lines without a numeric second
    field carry no valence and are skipped.
    """
    f = _fields(lines).select(
        F.col("f1").alias("token"),
        F.col("f2").try_cast("double").alias("valence"),
        "line_no",
    ).where(F.col("token").isNotNull() & (F.col("token") != "") & F.col("valence").isNotNull())
    return f.groupBy("token").agg(
        F.max_by(F.struct("valence", "line_no"), "line_no").alias("w")
    ).select("token", "w.valence", "w.line_no")


def parse_emoji_lexicon(lines: DataFrame) -> DataFrame:
    """``emoji, description, code_points, line_no``: one row per key, the last line winning."""
    f = _fields(lines).select(
        F.col("f1").alias("emoji"),
        F.col("f2").alias("description"),
        "line_no",
    ).where(F.col("emoji").isNotNull() & (F.col("emoji") != "") & F.col("description").isNotNull())
    return f.groupBy("emoji").agg(
        F.max_by(F.struct("description", "line_no"), "line_no").alias("w")
    ).select(
        "emoji",
        "w.description",
        F.char_length("emoji").cast("int").alias("code_points"),
        "w.line_no",
    )


def read_word_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return parse_word_lexicon(read_table(spark, root, "lexicon_words"))


def read_emoji_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return parse_emoji_lexicon(read_table(spark, root, "lexicon_emoji"))


def _small_cached(df: DataFrame) -> DataFrame:
    return df.cache() if is_small(df) else df


@dataclass(frozen=True)
class Lexicons:
    """The two tables the scorer looks tokens and emoji up in.

    ``words``: ``token, valence``.  ``emoji``: ``emoji, description`` holding
    single-code-point keys only, since scoring replaces one character at a time.
    """

    words: DataFrame
    emoji: DataFrame

    # A dictionary is as large as a vocabulary, whatever the size of the texts, so each task can hold it.
    @cached_property
    def valences(self) -> dict[str, float]:
        """The valence of each word that has one."""
        return dict(map(tuple, self.words.collect()))

    @cached_property
    def descriptions(self) -> dict[str, str]:
        """The description of each emoji."""
        return dict(map(tuple, self.emoji.collect()))

    @staticmethod
    def from_tables(words: DataFrame, emoji: DataFrame) -> "Lexicons":
        w = words.select("token", "valence")
        e = emoji.where(F.col("code_points") == 1).select("emoji", "description")
        # Once checked small, the parsed tables are cached, so
        # every job over the same lexicon files parses them once per session.
        return Lexicons(_small_cached(w), _small_cached(e))

    @staticmethod
    def load(spark: SparkSession, root: str) -> "Lexicons":
        return Lexicons.from_tables(read_word_lexicon(spark, root), read_emoji_lexicon(spark, root))

    @staticmethod
    def from_pairs(spark: SparkSession, words: dict[str, float], emoji: dict[str, str]) -> "Lexicons":
        w = spark.createDataFrame(list(words.items()), "token string, valence double")
        e = spark.createDataFrame(list(emoji.items()), "emoji string, description string")
        e = e.withColumn("code_points", F.char_length("emoji"))
        return Lexicons.from_tables(w, e)
