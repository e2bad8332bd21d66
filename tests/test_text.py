import time

import pytest

from moodtick.functions.text import clean_text, split_whitespace, strip_punctuation, strip_whitespace
from moodtick.operators.sentiment import split_sentences


@pytest.mark.parametrize("text,expected", [
    ("RT @bob_x: #BTC up 5%! https://t.co/a1", "RT x BTC up 5"),
    ("don't café", "don t caf"),
    ("@bob \U0001F680", ""),
    ("a\tb  c", "a b c"),
    ("", ""),
    ("_http://a.b c@d éftp://e f", "c f"),
    ("@a://b x:// y://z", "b x"),
])
def test_clean_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(clean_text("t").alias("c")).first()["c"]
    assert got == expected


def test_clean_text_keeps_null(spark):
    assert spark.createDataFrame([(None,)], "t string").select(clean_text("t")).first()[0] is None


def test_long_words_and_gaps_take_time_by_their_length(spark):
    # Made-up text: one long word, then two letters far apart.
    word, gap = "a" * 200_000, "b" + " " * 200_000 + "c"
    df = spark.createDataFrame([(word, f" {gap}\u3000")], "word string, gap string")
    start = time.monotonic()
    got = df.select(clean_text("word"), strip_whitespace("gap")).first()
    assert time.monotonic() - start < 20
    assert tuple(got) == (word, gap)


def test_split_follows_python_white_space(spark):
    # A no-break space and an information separator split; a zero-width space does not.
    text = " a b\x1cc d​e\n"
    got = spark.createDataFrame([(text,)], "t string").select(split_whitespace("t")).first()[0]
    assert got == text.split()


def test_strip_punctuation_keeps_short_tokens(spark):
    rows = [(":)",), ("'hello!",), ("ok.",), ("--",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(strip_punctuation("t")).collect()]
    assert got == [":)", "hello", "ok.", "--"]


def test_sentences_split_after_marks_and_line_breaks(spark):
    text = "Good day! Bad night?? ok...fine\nnext line.  "
    got = spark.createDataFrame([(text,)], "t string").select(split_sentences("t")).first()[0]
    assert [s.strip() for s in got] == ["Good day!", "Bad night??", "ok...fine", "next line."]


def test_lake_key_and_epochs(spark):
    from moodtick.functions.time import epoch_millis_to_ts, epoch_seconds_to_ts, lake_key

    row = spark.createDataFrame([(1704171600, 1704171600123)], "s long, ms long").select(
        lake_key("tweets", epoch_seconds_to_ts("s"), "csv").alias("key"),
        epoch_millis_to_ts("ms").alias("ts")).first()
    assert row["key"] == "tweets/2024/1/2/5.csv"
    assert row["ts"].microsecond == 123000
