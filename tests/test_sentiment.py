import math

import pytest
from pyspark.sql import functions as F

from moodtick.operators import sentiment
from moodtick.sources.lexicons import Lexicons

# A small lexicon of our own for rule checks.
WORDS = {"good": 2.0, "fine": 1.0, "bad": -2.0, "no": -1.0, "kind": 2.0, "bomb": -2.0, "smile": 1.0, ":)": 2.0}
EMOJI = {"\U0001F601": "big smile"}

# text -> (token valences, neg, neu, pos, compound), traced by hand.
CASES = {
    "good": ([2], 0.0, 0.0, 1.0, 0.4588),
    "plain words": ([0, 0], 0.0, 1.0, 0.0, 0.0),
    "very good": ([0, 2.293], 0.0, 0.233, 0.767, 0.5095),
    "very bad": ([0, -2.293], 0.767, 0.233, 0.0, -0.5095),
    "very plain good": ([0, 0, 2.27835], 0.0, 0.379, 0.621, 0.5070),
    "not good": ([0, -1.48], 0.713, 0.287, 0.0, -0.3570),
    "GOOD coin": ([2.733, 0], 0.0, 0.211, 0.789, 0.5766),
    "GOOD": ([2], 0.0, 0.0, 1.0, 0.4588),
    "good!!!!!": ([2], 0.0, 0.0, 1.0, 0.6331),
    "bad??": ([-2], 1.0, 0.0, 0.0, -0.5204),
    "good bad!": ([2, -2], 0.5, 0.0, 0.5, 0.0),
    "no good": ([0, -1.48], 0.713, 0.287, 0.0, -0.3570),
    "NO good": ([-0.733, -1.48], 1.0, 0.0, 0.0, -0.4961),
    "never so good": ([0, 0, 2.86625], 0.0, 0.341, 0.659, 0.5949),
    "without doubt good": ([0, 0, 2], 0.0, 0.4, 0.6, 0.4588),
    "it is so good": ([0, 0, 0, 2.86625], 0.0, 0.437, 0.563, 0.5949),
    "it was kind of good": ([0, 0, 0, 0, 1.707], 0.0, 0.596, 0.404, 0.4033),
    "kind of good": ([0, 0, 2], 0.0, 0.4, 0.6, 0.4588),
    "it is the bomb": ([0, 0, 0, 3], 0.0, 0.429, 0.571, 0.6124),
    "least good": ([0, -1.48], 0.713, 0.287, 0.0, -0.3570),
    "at least good": ([0, 0, 2], 0.0, 0.4, 0.6, 0.4588),
    "good but bad": ([1, 0, -3], 0.571, 0.143, 0.286, -0.4588),
    "good but fine": ([1, 0, 1.5], 0.0, 0.182, 0.818, 0.5423),
    ":)": ([2], 0.0, 0.0, 1.0, 0.4588),
    "ok\U0001F601": ([0, 0, 1], 0.0, 0.5, 0.5, 0.25),
    "\U0001F601ok": ([0, 0], 0.0, 1.0, 0.0, 0.0),
    "": ([], 0.0, 0.0, 0.0, 0.0),
}


@pytest.fixture(scope="module")
def lex(spark):
    return Lexicons.from_pairs(spark, WORDS, EMOJI)


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(t,) for t in CASES] + [(None,), ("good",)]
    return spark.createDataFrame(rows, "text string")


def test_scores_match_hand_traced_cases(texts, lex):
    got = {r["text"]: r for r in sentiment.score_texts(texts, lex).collect()}
    assert set(got) == set(CASES)
    for text, (_, neg, neu, pos, compound) in CASES.items():
        r = got[text]
        assert (r["neg"], r["neu"], r["pos"]) == pytest.approx((neg, neu, pos), abs=1e-9), text
        assert r["compound"] == pytest.approx(compound, abs=1e-9), text


def test_token_valences_match_hand_traced_cases(texts, lex):
    rows = sentiment.token_valences(texts, lex).collect()
    got: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["text"], r["position"])):
        got.setdefault(r["text"], []).append(r["valence"])
    for text, (valences, *_rest) in CASES.items():
        assert got.get(text, []) == pytest.approx(valences, abs=1e-9), text


def test_null_text_gets_null_scores(texts, lex):
    out = sentiment.with_scores(texts, "text", lex).where(F.col("text").isNull()).collect()
    assert len(out) == 1 and out[0]["compound"] is None


def test_shares_sum_to_one(texts, lex):
    for r in sentiment.score_texts(texts, lex).collect():
        total = r["neg"] + r["neu"] + r["pos"]
        assert total == 0 or math.isclose(total, 1.0, abs_tol=0.002)
        assert -1 <= r["compound"] <= 1


def test_scoring_moves_no_rows(spark, small_root, lex):
    rows = spark.read.parquet(f"{small_root}/tweets.parquet")
    plan = sentiment.with_scores(rows, "text", lex)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan


def test_rules_run_on_batches_not_as_expressions_for_each_token(texts, lex):
    plan = sentiment.with_scores(texts, "text", lex)._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan


def test_texts_of_a_batch_do_not_affect_each_other(spark, lex):
    df = spark.createDataFrame([("not",), ("good",), ("no",), ("good",), ("",), ("kind",), ("of",)], "text string").coalesce(1)
    got = [r["compound"] for r in sentiment.with_scores(df, "text", lex).where("text in ('good', 'kind')").collect()]
    assert got == [0.4588] * 3


def test_tokens_are_rated_once(texts, lex):
    plan = sentiment.token_valences(texts, lex)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
