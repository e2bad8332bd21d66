import datetime as dt
import json
import tempfile

import pytest

from moodtick.sources.lexicons import Lexicons
from moodtick.streaming import tweets as tweet_streams

SCHEMA = "kafka_partition int, kafka_offset bigint, topic string, received_at timestamp, payload string"


def msg(partition, offset, minute, tweet_id, text="good", created="2024-01-01T10:00:00.000Z", tags=()):
    data = {"id": tweet_id, "text": text, "created_at": created, "author_id": "1", "lang": "en",
            "public_metrics": {"retweet_count": 1, "like_count": 2}}
    if tags:
        data["entities"] = {"hashtags": [{"start": 0, "end": 3, "tag": t} for t in tags]}
    return (partition, offset, "crypto_raw", dt.datetime(2024, 1, 1, 10, minute), json.dumps({"data": data}))


# Made-up stream deliveries, one list per arriving file: a redelivery across
# files, a keep-alive, cut-off JSON, a numeric id and a tweet posted a day early.
WAVES = [
    [msg(0, 0, 1, "a", tags=("BTC", "BTC")), msg(0, 1, 2, "b", text="bad", tags=("btc",)),
     (0, 2, "crypto_raw", dt.datetime(2024, 1, 1, 10, 3), "\r\n")],
    [msg(1, 0, 4, "a", tags=("BTC",)), (1, 1, "crypto_raw", dt.datetime(2024, 1, 1, 10, 5), '{"data": {"id": "c'),
     msg(1, 2, 6, "late", created="2023-12-31T09:30:00.000Z")],
    [(0, 3, "crypto_raw", dt.datetime(2024, 1, 1, 10, 7), json.dumps({"data": {"id": 5}})),
     msg(0, 4, 8, "b", text="bad")],
]


def test_an_earlier_delivery_that_comes_later_takes_the_place_of_the_stored_one(spark):
    out = tempfile.mkdtemp(prefix="moodtick-stream-", dir="/tmp")
    lex = Lexicons.from_pairs(spark, {"good": 2.0, "bad": -2.0}, {})
    # Made-up deliveries of one tweet, edited in between, in three micro-batches; the first has no tweet.
    batches = [[(0, 0, "crypto_raw", dt.datetime(2024, 1, 1, 10, 0), "")],
               [msg(0, 2, 9, "a", text="bad", tags=("eth",)), msg(0, 3, 9, "b", tags=("eth",))],
               [msg(0, 1, 5, "a", text="good", created="2024-01-01T09:00:00.000Z", tags=("BTC",))],
               [msg(0, 4, 7, "a", text="bad", tags=("eth",))]]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):  # each micro-batch is replayed once
            tweet_streams.ingest_batch(spark.createDataFrame(rows, SCHEMA), batch_id, out, lex)
    rows = {r["tweet_id"]: r["text"] for r in tweet_streams.ingested_tweets(spark, out).collect()}
    assert rows == {"a": "good", "b": "good"}
    hourly = {r["window_start"].hour: (r["tweets"], r["average_compound_score"] > 0)
              for r in tweet_streams.hourly_sentiment(spark, out).collect()}
    assert hourly == {9: (1, True), 10: (1, True)}
    tags = {r["hashtag"]: r["tweets"] for r in tweet_streams.hashtag_counts(spark, out).collect()}
    assert tags == {"BTC": 1, "eth": 1}
