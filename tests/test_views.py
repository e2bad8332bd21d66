import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodtick.operators import views


def ts(h, m=0):
    return dt.datetime(2024, 1, 1, h, m)


@pytest.fixture(scope="module")
def tweets(spark):
    rows = [
        ("t1", ts(10, 5), 0.5, 0.5, 0.0, 0.6, 2),
        ("t2", ts(10, 5), 0.7, 0.1, 0.2, -0.2, 3),
        ("t3", ts(10, 40), 0.9, 0.0, 0.1, -0.1, 0),
        ("t4", ts(11, 0), 1.0, 0.0, 0.0, 0.0, 1),
    ]
    return spark.createDataFrame(
        rows, "tweet_id string, created_at timestamp, neu double, pos double, neg double, compound double, "
              "retweets bigint")


@pytest.fixture(scope="module")
def hashtags(spark):
    return spark.createDataFrame([("t1", "BTC"), ("t2", "BTC"), ("t3", "BTC"), ("t4", "btc")],
                                 "tweet_id string, hashtag string")


@pytest.fixture(scope="module")
def market(spark):
    rows = [("BTC", ts(10, 0), 100.0, 10.0, 1000.0, 1), ("BTC", ts(10, 59), 200.0, 30.0, 3000.0, 1),
            ("ETH", ts(10, 0), 30.0, 5.0, 300.0, 2), ("ETH", ts(11, 0), 40.0, 5.0, 400.0, 2)]
    return spark.createDataFrame(
        rows, "symbol string, last_updated timestamp, price double, volume_24h double, market_cap double, "
              "cmc_rank bigint")


def by_hour(df):
    return {r["hour"]: r for r in df.collect()}


def test_post_view_averages_every_coin(tweets, market):
    posts = tweets.select(F.col("created_at").alias("created_utc"), F.col("neu").alias("neutral_score"),
                          F.col("pos").alias("positive_score"), F.col("neg").alias("negative_score"), "compound")
    got = by_hour(views.post_hourly_sentiment(posts, market))
    assert (got[10]["average_neutral_score"], got[10]["average_positive_score"], got[10]["average_negative_score"],
            got[10]["average_compound_score"], got[10]["price"]) == pytest.approx((0.7, 0.2, 0.1, 0.1, 110))
    assert (got[11]["average_neutral_score"], got[11]["price"]) == pytest.approx((1.0, 40))


def test_tweet_view_keeps_hours_with_quotes(tweets, market):
    got = by_hour(views.tweet_hourly_sentiment(tweets, market))
    assert set(got) == {10, 11}
    assert got[10]["average_compound_score"] == pytest.approx(0.1)


def test_percent_view_divides_twice_unless_corrected(tweets):
    got = by_hour(views.tweet_hourly_percent(tweets))
    fixed = by_hour(views.tweet_hourly_percent(tweets, corrected=True))
    assert (got[10]["percent_neutral_score"], got[10]["percent_positive_score"],
            got[10]["percent_negative_score"], got[10]["number_of_retweets"]) == pytest.approx(
        (70, 6.666667, 3.333333, 5), rel=1e-6)
    assert (fixed[10]["percent_positive_score"], fixed[10]["percent_negative_score"]) == pytest.approx((20, 10))
    assert (got[11]["percent_neutral_score"], got[11]["number_of_retweets"]) == pytest.approx((100, 1))


def test_flagship_view_uses_one_symbol(tweets, market):
    got = by_hour(views.price_vs_sentiment(tweets, market, "BTC"))
    assert set(got) == {10}
    r = got[10]
    assert (r["average_neutral_score"], r["price"], r["volume"], r["market_cap"], r["rank"]) == pytest.approx(
        (0.7, 150, 20, 2000, 1))


def test_flagship_equals_join_then_average(tweets, market):
    naive = (tweets.join(market.where(F.col("symbol") == "BTC"),
                         F.date_trunc("hour", "created_at") == F.date_trunc("hour", "last_updated"))
             .groupBy(F.hour("created_at").alias("hour")).agg(F.avg("neu").alias("n"), F.avg("price").alias("p")))
    want = {r["hour"]: (r["n"], r["p"]) for r in naive.collect()}
    got = {h: (r["average_neutral_score"], r["price"]) for h, r in
           by_hour(views.price_vs_sentiment(tweets, market, "BTC")).items()}
    assert got.keys() == want.keys()
    for h in got:
        assert got[h] == pytest.approx(want[h])


def test_hashtags_last_hour_counts_by_day(tweets, hashtags):
    got = views.hashtags_last_hour(tweets, hashtags, F.lit(ts(11, 5))).collect()
    assert sorted((r["date_created"], r["hashtag"], r["count"]) for r in got) == [
        (ts(10, 5), "BTC", 2), (ts(10, 40), "BTC", 2), (ts(11, 0), "btc", 1)]


def test_distinct_mentions_counts_tweets_per_pair(tweets, hashtags):
    got = {(r["created_at"], r["hashtag"]): r["tweets"] for r in views.distinct_mentions(tweets, hashtags).collect()}
    assert got == {(ts(10, 5), "BTC"): 2, (ts(10, 40), "BTC"): 1, (ts(11, 0), "btc"): 1}
