"""Stored tables that runs update: dashboard views, engagement, search index; and forecasts. All rows are made up."""

import datetime as dt
import json
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodtick.operators import engagement, search, views
from moodtick.operators.forecast import forecast_hours
from moodtick.operators.rows import first_by
from moodtick.plans import ingest, loads, refresh, social
from moodtick.schemas import flat_schema
from moodtick.session import new_work_dir
from moodtick.sources import lake
from moodtick.sources.lexicons import Lexicons

from .test_loads import ROWS, TWEET_SCHEMA, t

POSTS = [("a", "ann", "good news", 1_704_102_000, "x", 5, t(10, 2)), ("b", None, "bad", 1_704_103_000, "x", 1, t(10, 2)),
         ("a", "ann", "good news", 1_704_102_000, "x", 3, t(11, 2)), ("b", "bob", "bad", 1_704_106_900, "x", 9, t(12, 2)),
         ("c", "cat", "", 1_704_107_000, "x", None, t(12, 2))]
POST_SCHEMA = "id string, author string, title string, created_utc bigint, subreddit string, score bigint, fetched_at timestamp"


def listing(i, fetched, hour, **prices):
    coins = [{"symbol": s, "cmc_rank": 1, "tags": [], "last_updated": f"2024-01-01T{hour:02d}:10:00.000Z",
              "quote": {"USD": {"price": p, "market_cap": p * 10}}} for s, p in prices.items()]
    return i, fetched, json.dumps({"data": coins})


def test_stored_views_equal_a_full_computation(spark):
    lex = Lexicons.from_pairs(spark, {"good": 2.0, "bad": -2.0}, {})
    raw = {"tweets": spark.createDataFrame(ROWS, TWEET_SCHEMA), "forum_posts": spark.createDataFrame(POSTS, POST_SCHEMA),
           "listing_responses": spark.createDataFrame([listing(1, t(10, 5), 9, BTC=2.0, ETH=4.0), listing(2, t(11, 5), 11, BTC=3.0),
                                                       listing(3, t(12, 5), 9, BTC=5.0)],
                                                      "response_id bigint, fetched_at timestamp, json_data string")}
    wh = loads.Warehouse(new_work_dir(spark, "test"))
    # The first run comes last, so tweets move to their earlier versions and hours change again.
    for hours in ((11, 12), (10,)):
        for source, rows in raw.items():
            loads.load_runs(spark, wh, source, rows.where(F.hour("fetched_at").isin(*hours)), lex=lex)
        assert refresh.refresh(spark, wh)
    assert not refresh.refresh(spark, wh)
    refresh.register_stored_views(spark, wh)
    tweets, tags, posts, market = (loads.final_table(spark, wh, n) for n in ("final_tweets", "final_hashtags", "final_posts", "final_market"))
    whole = {
        "post_hourly_sentiment": views.post_hourly_sentiment(posts, market),
        "tweet_hourly_sentiment": views.tweet_hourly_sentiment(tweets, market),
        "tweet_hourly_percent": views.tweet_hourly_percent(tweets),
        "price_vs_sentiment": views.price_vs_sentiment(tweets, market),
        "hashtags_last_hour": views.hashtags_last_hour(tweets, tags, tweets.agg(F.max("created_at")).scalar()),
    }
    for name, rows in whole.items():
        stored = spark.sql(f"SELECT * FROM {name}")
        assert stored.columns == rows.columns
        expected = sorted(map(tuple, rows.collect()))
        found = sorted(map(tuple, stored.collect()))
        assert expected and len(found) == len(expected)
        for a, b in zip(found, expected):
            assert a == pytest.approx(b) if not isinstance(a[0], dt.datetime) else a == b


def test_a_later_refresh_reads_new_batches_only(spark):
    lex = Lexicons.from_pairs(spark, {"good": 2.0}, {})
    raw = spark.createDataFrame(ROWS, TWEET_SCHEMA)
    wh = loads.Warehouse(new_work_dir(spark, "test"))
    sums = loads.pending_runs(spark, wh, "tweets", raw, checksums=True)
    assert list(sums) == loads.pending_runs(spark, wh, "tweets", raw)
    first, *later = sums
    loads.load_runs(spark, wh, "tweets", raw, runs={first: sums[first]}, lex=lex)
    seen = [r[0] for r in loads.all_batches(spark, wh).collect()]
    # Known checksums need no look at the rows.
    assert loads.load_runs(spark, wh, "tweets", None, runs={first: sums[first]}, lex=lex) == 0
    loads.load_runs(spark, wh, "tweets", raw, runs={r: sums[r] for r in later}, lex=lex)
    new = [r[0] for r in loads.all_batches(spark, wh).collect() if r[0] not in seen]
    changes = loads.changes(spark, wh, "final_tweets", spark.createDataFrame([(b,) for b in seen], "load_batch bigint"), new)
    assert sorted((r.tweet_id, r.change) for r in changes.collect()) == [("3", 1), ("4", 1)]
    assert re.search(r"PartitionFilters: \[[^\]]*load_batch#\d+L? = ", changes._jdf.queryExecution().executedPlan().toString())


def test_engagement_is_that_of_the_latest_fetch_in_any_order(spark):
    posts = engagement.post_fetches(spark.createDataFrame(POSTS, POST_SCHEMA))
    tweets = engagement.tweet_fetches(spark.createDataFrame(ROWS, TWEET_SCHEMA))
    fetches, path = tweets.union(posts), new_work_dir(spark, "test")
    for hour in (12, 10, 11, 10):
        engagement.apply_fetches(spark, path, fetches.where(F.hour("fetched_at") == hour))
    found = {(r.network, r.post_id): (len(r.fetch_times), r.last_fetched_at, r.retweets, r.votes, r.loaded) for r in engagement.stored(spark, path).collect()}
    assert found == {("twitter", "1"): (2, t(11, 2), 5, None, True), ("twitter", "2"): (1, t(10, 1), 0, None, True),
                     ("twitter", "3"): (2, t(12, 3), 1, None, True), ("twitter", "4"): (1, t(12, 3), 2, None, True),
                     ("forum", "a"): (2, t(11, 2), None, 3, True), ("forum", "b"): (2, t(12, 2), None, 9, True),
                     ("forum", "c"): (1, t(12, 2), None, None, True)}


def test_index_looks_up_terms_in_few_files(spark):
    texts = [("Élan élan 3x", "a"), ("x́y X, 日本-z", "b"), ("🚀 !!", "c"), (None, "d"), *[(f"word{i} common", str(i)) for i in range(300)]]
    postings = search.term_postings(spark.createDataFrame(texts, "title string, id string"), ["id"], "title")
    path = new_work_dir(spark, "test")
    search.write_index(postings, path)
    rows = {(r.term, r.id): (r.occurrences, r.document_terms, r.documents) for r in search.look_up(spark, path, "ÉLAN", "3x", "x́y", "日本", "x").collect()}
    assert rows == {("élan", "a"): (2, 3, 1), ("3x", "a"): (1, 3, 1), ("x́y", "b"): (1, 4, 1), ("x", "b"): (1, 4, 1), ("日本", "b"): (1, 4, 1)}
    assert search.look_up(spark, path, "common").where("documents = 300").count() == 300
    files = spark.read.parquet(path).inputFiles()
    one = search.look_up(spark, path, "word7").select("term", F.input_file_name().alias("file"))
    folder = one.first().file.rsplit("/", 1)[0]
    assert one.count() == 1 and sum(f.startswith(folder) for f in files) < len(files) / 10


def test_terms_are_counted_where_their_documents_are(spark):
    texts = spark.createDataFrame([("b a b", "1", 2), ("a", "1", 1), (None, "2", 1)], "title string, id string, at int")
    counts = search.term_counts(first_by(texts, "id", [-F.col("at")]), ["id"], "title")
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in counts.collect()} == {("b", "1", 3, 2), ("a", "1", 3, 1)}


def test_terms_are_counted_without_holding_other_documents(spark):
    texts = [("b a b", "1"), ("A a, a!", "2"), (None, "3"), ("", "4"), ("?!", "5"), ("c", None)]
    counts = search.term_counts(spark.createDataFrame(texts, "title string, id string"), ["id"], "title")
    assert "Aggregate" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counts.where("id is not null").collect())) == [("a", "1", 3, 1), ("a", "2", 3, 3), ("b", "1", 3, 2)]
    assert [tuple(r) for r in counts.where("id is null").collect()] == [("c", None, 1, 1)]


def test_index_holds_rows_that_come_twice_once(spark):
    root = new_work_dir(spark, "test")
    for name, rows, schema in (("tweets", ROWS, TWEET_SCHEMA), ("forum_posts", POSTS, POST_SCHEMA)):
        spark.createDataFrame(rows * 2, schema).write.parquet(f"{root}/{name}.parquet")
    found = social.search_index(spark, root)
    assert found.count() == found.select("term", "network", "post_id").distinct().count() > 0
    sums = found.groupBy("network", "post_id").agg((F.sum("occurrences") == F.max("document_terms")).alias("whole"))
    assert sums.where("not whole").isEmpty()
    assert {(r.term, r.post_id, r.occurrences, r.document_terms) for r in found.where("network = 'forum'").collect()} == {
        ("good", "a", 1, 2), ("news", "a", 1, 2), ("bad", "b", 1, 1)}
    wrong = found.join(found.groupBy("term").agg(F.count("*").alias("n")), "term").where("documents <> n")
    assert wrong.isEmpty()


def test_forecasts_equal_a_fit_on_the_past(spark):
    rng, rows = random.Random(1), []
    for h in range(120):
        x = 0.5 if h < 30 else None if h % 17 == 0 else rng.uniform(-1, 1)
        rows.append((dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), x, None if h % 13 == 0 else rng.uniform(-.1, .1)))
    found = {r.hour_start: r for r in forecast_hours(spark.createDataFrame(rows, "hour_start timestamp, x double, y double")).collect()}
    assert len(found) == sum(x is not None for _, x, _ in rows)
    for i, (hour, x, y) in enumerate(rows):
        past = [(a, b) for _, a, b in rows[:i] if a is not None and b is not None]
        if x is not None:
            assert found[hour].training_hours == len(past) and found[hour].y == y
            if len(past) < 24 or len({a for a, _ in past}) == 1:
                assert found[hour].forecast is None
            else:
                slope, start = np.polyfit(*zip(*past), 1)
                assert found[hour].forecast == pytest.approx(start + slope * x, abs=1e-9)


def test_each_landed_file_is_copied_once(spark):
    schema = flat_schema("a string, b bigint, at timestamp")
    rows = spark.createDataFrame([(f'x, "{i}"\n', i, t(9 + i % 3)) for i in range(12)], schema)
    folder = new_work_dir(spark, "test")
    landing, target = f"{folder}/landing", f"{folder}/table"
    assert lake.copy_into(spark, landing, target, schema) == 0 and lake.copied_rows(spark, target, schema).count() == 0
    lake.write_hourly_csv(rows.where("b < 6"), landing, "at")
    assert lake.copy_into(spark, landing, target, schema) > 0 and lake.copy_into(spark, landing, target, schema) == 0
    # Each run lands again with more rows, under other file names.
    lake.write_hourly_csv(rows, landing, "at")
    files = [r.path for r in lake.list_files(spark, landing, ".csv").collect()]
    assert lake.copy_into(spark, files[:1], target, schema) == 1
    assert lake.copy_into(spark, landing, target, schema) == len(files) - 1
    found = lake.copied_rows(spark, target, schema)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.collect()))
    # Rows of a copy that never reached its manifest don't count.
    spark.read.parquet(target).withColumn("copy", F.lit(99)).write.mode("append").partitionBy("copy").parquet(target)
    assert lake.copied_rows(spark, target, schema).count() == 12
    part = f"{folder}/part"
    lake.copy_into(spark, f"{landing}/year=2024/month=1", part, schema, columns=["b", "at"])
    assert {(r.a, r.b) for r in lake.copied_rows(spark, part, schema).collect()} == {(None, i) for i in range(12)}


def test_staging_is_rebuilt_from_landed_files(spark, small_root):
    found = ingest.rebuild_staging(spark, small_root)
    staged = social.stage_tweets(spark, small_root).select(
        "tweet_id", "text", "created_at", F.lit(None).alias("source"), F.lit(None).alias("language"), "retweets", "compound", "fetched_at")
    assert found.columns == staged.columns and found.exceptAll(staged).count() == staged.exceptAll(found).count() == 0
