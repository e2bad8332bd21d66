import datetime as dt

from pyspark.sql import functions as F

from moodtick.operators.rows import first_by
from moodtick.operators.sentiment import with_scores
from moodtick.sources.lexicons import Lexicons


def test_hot_text_scores_every_row(spark):
    lex = Lexicons.from_pairs(spark, {"good": 2.0, "bad": -2.0}, {})
    # Made-up alert text repeated on a third of the rows.
    hot = [(i, "BTC price alert: good entry!") for i in range(3000)]
    rest = [(3000 + i, f"bad day {i}") for i in range(6000)]
    df = spark.createDataFrame(hot + rest, "k long, text string").repartition(16)
    scored = with_scores(df, "text", lex)
    assert scored.count() == 9000
    hot_scores = scored.where(F.col("k") < 3000).select("compound").distinct().collect()
    assert len(hot_scores) == 1 and hot_scores[0][0] > 0
    assert scored.where((F.col("k") >= 3000) & ~(F.col("compound") < 0)).count() == 0


def test_hot_key_first_row(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [("hot", base + dt.timedelta(minutes=i), i) for i in range(5000, 0, -1)]
    rows += [(f"id{i}", base, i) for i in range(100)]
    df = spark.createDataFrame(rows, "id string, fetched_at timestamp, n long").repartition(16)
    first = {r["id"]: r["n"] for r in first_by(df, "id", [F.col("fetched_at")]).collect()}
    assert first["hot"] == 1 and len(first) == 101


def test_rows_that_tie_are_told_apart_by_their_other_columns(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("a", at, "x", 2), ("a", at, "x", 1), ("a", at, "y", 0), ("b", at, None, 5), ("b", at, "x", 4)]
    for some in (rows, rows[::-1]):
        df = spark.createDataFrame(some, "id string, fetched_at timestamp, text string, n long").coalesce(1)
        found = first_by(df, "id", ["fetched_at", F.col("text").isNull(), "text", "n"])
        assert found.columns == df.columns
        assert sorted(map(tuple, found.collect())) == [("a", at, "x", 1), ("b", at, "x", 4)]
