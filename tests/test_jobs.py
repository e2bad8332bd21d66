import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from moodtick.operators import trends
from moodtick.operators.sentiment import document_sentiment, tag_sentiment
from moodtick.plans import dashboard, ingest, social
from moodtick.plans import warehouse as wh
from moodtick.sources.lexicons import Lexicons


def test_staged_csv_round_trip_equals_staged_rows(spark, small_root):
    back = ingest.staged_csv_round_trip(spark, small_root)
    staged = ingest.social.stage_tweets(ingest.tables.tweets(spark, small_root), wh.lexicons(spark, small_root))
    assert back.count() == staged.count()
    assert back.exceptAll(staged).count() == 0
    assert staged.exceptAll(back).count() == 0


def test_clustered_files_hold_one_date_in_time_order(spark, small_root):
    out = ingest.cluster_tweet_facts(spark, small_root).collect()
    final = wh.final_tweets(spark, small_root)
    assert sum(r["tweets"] for r in out) == final.count()
    folder = max(glob.glob("/tmp/**/moodtick-clustered-tweets-*", recursive=True)
                 + glob.glob(f"{spark.conf.get('spark.checkpoint.dir').replace('file:', '')}/moodtick-clustered-tweets-*"),
                 key=os.path.getmtime)
    for path in glob.glob(f"{folder}/created_date=*/*.parquet"):
        rows = spark.read.parquet(path).select("created_at").collect()
        times = [r[0] for r in rows]
        assert times == sorted(times)
        assert len({t.date() for t in times}) <= 1


def test_top_k_per_group_equals_brute_force(spark):
    rows = [(d, f"tag{i}", (i * 7 + d) % 13) for d in range(3) for i in range(200)]
    df = spark.createDataFrame(rows, "day int, hashtag string, tweets int")
    got = trends.top_k_per_group(df, ["day"], [F.col("tweets").desc(), F.col("hashtag").asc()], 5, "hashtag")
    got = sorted((r["day"], r["rank"], r["hashtag"]) for r in got.collect())
    want = []
    for d in range(3):
        ranked = sorted((r for r in rows if r[0] == d), key=lambda r: (-r[2], r[1]))[:5]
        want += [(d, k + 1, r[1]) for k, r in enumerate(ranked)]
    assert got == sorted(want)


def test_hashtag_symbols_ignore_case_and_take_best_rank(spark):
    tags = spark.createDataFrame([("t1", " Bitcoin"), ("t2", "BTC"), ("t3", "ether"), ("t4", "SOL")],
                                 "tweet_id string, hashtag string")
    market = spark.createDataFrame(
        [("BTC", "Bitcoin", 1), ("BTC", "Bitcoin", 3), ("BTC2", "bitcoin", 40), ("ETH", "Ether", 2),
         ("SOL", "Solana", None)], "symbol string, name string, cmc_rank bigint")
    got = {r["hashtag"]: (r["symbol"], r["rank"]) for r in trends.hashtag_symbols(tags, market).collect()}
    assert got == {" Bitcoin": ("BTC", 1), "BTC": ("BTC", 1), "ether": ("ETH", 2), "SOL": ("SOL", None)}


def test_document_and_tag_sentiment(spark):
    lex = Lexicons.from_pairs(spark, {"good": 2.0, "bad": -2.0}, {})
    docs = spark.createDataFrame([("a", "good. bad!\nplain"), ("b", "   ")], "id string, text string")
    got = {r["id"]: r for r in document_sentiment(docs, "id", "text", lex).collect()}
    assert set(got) == {"a"} and got["a"]["sentences"] == 3
    bad_with_mark = -2.292 / math.sqrt(2.292 ** 2 + 15)
    assert got["a"]["compound"] == pytest.approx(round((0.4588 + round(bad_with_mark, 4) + 0.0) / 3, 4), abs=1e-4)
    tags = spark.createDataFrame([("t", "good"), ("t", "good"), ("t", "plain")], "id string, tag string")
    got = tag_sentiment(tags, "id", "tag", lex).first()
    assert (got["tags"], got["compound"]) == (2, round(0.4588 / 2, 4))


def test_correlation_matches_direct_formula(spark, medium_root):
    view = dashboard.price_vs_sentiment(spark, medium_root).collect()
    got = dashboard.sentiment_price_correlation(spark, medium_root).first()
    assert got["hours"] == len(view)
    xs = [r["average_compound_score"] for r in view]
    ys = [r["price"] for r in view]
    if len(xs) >= 2:
        mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
        sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
        sxx = sum((x - mx) ** 2 for x in xs)
        syy = sum((y - my) ** 2 for y in ys)
        want = sxy / math.sqrt(sxx * syy) if sxx > 0 and syy > 0 else None
        assert (got["price_correlation"] is None and want is None) or got["price_correlation"] == pytest.approx(want)


@pytest.mark.parametrize("job", [dashboard.forecast_next_hour_return, dashboard.price_reaction, dashboard.sentiment_price_correlation])
def test_tweets_are_scored_once_for_steps_that_read_them_again(spark, small_root, job):
    plan = job(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert "public_metrics" not in plan


def test_coin_mentions_parse_listings_before_their_plan(spark, small_root):
    found = social.symbol_mention_sentiment(spark, small_root)
    assert "listing_responses" not in "".join(found.inputFiles())
