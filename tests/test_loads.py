import datetime as dt
import json
import pathlib
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from moodtick.operators.social import final_tweets, tweet_hashtags
from moodtick.plans import loads
from moodtick.sources import lake
from moodtick.sources.lexicons import Lexicons

WORDS = {"good": 2.0, "bad": -2.0}

TWEET_SCHEMA = (
    "id string, text string, created_at timestamp, author_id string, source string, lang string, "
    "public_metrics struct<retweet_count bigint, reply_count bigint, like_count bigint, quote_count bigint>, "
    "geo struct<place_id string, coordinates array<double>>, entities struct<hashtags array<struct<tag string>>>, "
    "fetched_at timestamp")


def t(h, m=0):
    return dt.datetime(2024, 1, 1, h, m)


def metrics(rt):
    return (rt, 0, 0, 0)


def tags(*names):
    return ({"hashtags": [{"tag": n} for n in names]},) if names else (None,)


# Made-up tweet rows over three hourly runs: re-fetches with larger metrics,
# an exact repeated row, a row failing the not-null rules whose id loads later,
# and an empty text.
ROWS = [
    ("1", "good coin", t(9, 50), "7", "web", "en", metrics(1), None, *tags("BTC", "eth"), t(10, 1)),
    ("2", "bad day", t(9, 55), "7", "web", "en", metrics(0), (None, [1.5, 2.5]), *tags(), t(10, 1)),
    ("2", "bad day", t(9, 55), "7", "web", "en", metrics(0), (None, [1.5, 2.5]), *tags(), t(10, 1)),
    ("3", None, t(10, 20), "8", "web", "en", metrics(0), None, *tags("btc"), t(11, 2)),
    ("1", "good coin", t(9, 50), "7", "web", "en", metrics(5), None, *tags("BTC", "eth"), t(11, 2)),
    ("3", "fine now", t(10, 20), "8", "web", "en", metrics(1), None, *tags("btc"), t(12, 3)),
    ("4", "", t(11, 30), "9", "app", None, metrics(2), None, *tags("ETH"), t(12, 3)),
]


@pytest.fixture(scope="module")
def lex(spark):
    return Lexicons.from_pairs(spark, WORDS, {})


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, TWEET_SCHEMA)


def _load(spark, raw, lex, **kw):
    wh = loads.Warehouse(tempfile.mkdtemp(prefix="moodtick-test-", dir="/tmp"))
    loads.load_runs(spark, wh, "tweets", raw, lex=lex, **kw)
    return wh


def _rows(spark, wh, table):
    return sorted(tuple(r) for r in loads.final_table(spark, wh, table).collect())


def test_final_tweets_keep_first_landed_valid_rows(spark, raw, lex):
    wh = _load(spark, raw, lex, batches=1)
    got = {r["tweet_id"]: r for r in loads.final_table(spark, wh, "final_tweets").collect()}
    assert sorted(got) == ["1", "2", "3", "4"]
    assert got["1"]["retweets"] == 1
    assert got["3"]["text"] == "fine now"
    assert got["4"]["text"] == ""
    assert (got["2"]["latitude"], got["2"]["longitude"]) == (1.5, 2.5)
    quarantined = spark.read.parquet(wh.path("quarantine_tweets")).collect()
    assert [r["tweet_id"] for r in quarantined] == ["3"]


def test_batches_equal_one_pass_and_batch_plan(spark, raw, lex):
    one = _load(spark, raw, lex, batches=1)
    three = _load(spark, raw, lex, batches=3)
    for table in ("final_tweets", "final_hashtags"):
        assert _rows(spark, one, table) == _rows(spark, three, table)
    batch_plan = sorted(tuple(r) for r in final_tweets(raw, lex).collect())
    assert _rows(spark, one, "final_tweets") == batch_plan


def test_interrupted_load_restarts_and_replay_adds_nothing(spark, raw, lex):
    one = _load(spark, raw, lex, batches=1)
    wh = loads.Warehouse(tempfile.mkdtemp(prefix="moodtick-test-", dir="/tmp"))
    runs = loads.pending_runs(spark, wh, "tweets", raw)
    loads.load_runs(spark, wh, "tweets", raw, runs=runs[:1], lex=lex)
    with pytest.raises(loads.InterruptedLoad):
        loads.load_runs(spark, wh, "tweets", raw, runs=runs[1:], lex=lex, interrupt_batch=0,
                        interrupt="after_final_tweets")
    assert loads.load_runs(spark, wh, "tweets", raw, runs=runs[:1], lex=lex) == 0
    loads.load_runs(spark, wh, "tweets", raw, lex=lex, batches=2)
    assert loads.load_runs(spark, wh, "tweets", raw, lex=lex) == 0
    for table in ("final_tweets", "final_hashtags"):
        assert _rows(spark, wh, table) == _rows(spark, one, table)


def test_hashtags_are_judged_by_tweet_id(spark, raw, lex):
    wh = _load(spark, raw, lex, batches=3)
    got = dict(_rows(spark, wh, "final_hashtags"))
    assert got == {"1": "BTC", "3": "btc", "4": "ETH"}


def _listing(response_id, fetched, coins):
    return (response_id, fetched, json.dumps({"status": {"error_code": 0}, "data": coins}))


def test_listing_snapshots_load_once(spark):
    coin = {"symbol": "BTC", "name": "Bitcoin", "cmc_rank": 1, "tags": ["pow"], "max_supply": None,
            "last_updated": "2024-01-01T10:00:00.000Z", "quote": {"USD": {"price": 1.0}}}
    rows = [_listing(1, t(10, 5), [coin]), (2, t(11, 5), json.dumps({"status": {"error_code": 1}, "data": None})),
            _listing(3, t(12, 5), [coin, dict(coin, symbol="MATIC", tags=[])])]
    raw = spark.createDataFrame(rows, "response_id bigint, fetched_at timestamp, json_data string")
    wh = loads.Warehouse(tempfile.mkdtemp(prefix="moodtick-test-", dir="/tmp"))
    loads.load_runs(spark, wh, "listing_responses", raw, batches=2)
    assert loads.load_runs(spark, wh, "listing_responses", raw) == 0
    market = loads.final_table(spark, wh, "final_market")
    assert sorted((r["response_id"], r["symbol"]) for r in market.collect()) == [(1, "BTC"), (3, "BTC"), (3, "MATIC")]
    assert loads.final_table(spark, wh, "final_coin_tags").count() == 2
    log = loads.committed(spark, wh, "listing_responses").where(F.col("status") == "failed").collect()
    assert [r["run_hour"] for r in log] == [t(11)]


def test_candles_load_each_closed_candle_once(spark):
    hour = 3_600_000
    base = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)

    def candle(k, close):
        return [base + k * hour, "1", "2", "0.5", str(close), "10", base + (k + 1) * hour - 1, "5", 3, "1", "1", "0"]

    rows = [
        (1, "BTCUSDT", "1h", t(2, 10), json.dumps([candle(0, 1.5), candle(1, 1.6), candle(2, 1.7)])),
        (2, "BTCUSDT", "1h", t(3, 10), json.dumps([candle(1, 1.9), candle(2, 1.8), candle(3, 2.0)])),
        (3, "NOPE", "1h", t(3, 20), json.dumps({"code": -1121, "msg": "Invalid symbol."})),
    ]
    raw = spark.createDataFrame(rows, "response_id bigint, symbol string, interval string, fetched_at timestamp, "
                                      "payload string")
    wh = loads.Warehouse(tempfile.mkdtemp(prefix="moodtick-test-", dir="/tmp"))
    loads.load_runs(spark, wh, "candle_responses", raw, batches=2)
    facts = {r["open_time"]: r["close"] for r in loads.final_table(spark, wh, "candle_facts").collect()}
    # Candle 1 is closed in the first response, so its values come from there; candle 3 is still open.
    assert facts == {t(0): 1.5, t(1): 1.6, t(2): 1.8}


def _market(response_id, minute, **prices):
    """A made-up listing response fetched so many minutes after 2024-01-01 10:00 UTC."""
    coins = [{"symbol": s, "name": s, "cmc_rank": 1, "tags": ["pow"], "max_supply": None,
              "last_updated": "2024-01-01T10:00:00.000Z", "quote": {"USD": {"price": p}}} for s, p in prices.items()]
    return (response_id, 1_704_103_200 + 60 * minute, json.dumps({"status": {"error_code": 0}, "data": coins}))


def _responses(spark, *rows):
    raw = spark.createDataFrame(list(rows), "response_id bigint, second bigint, json_data string")
    return raw.select("response_id", F.timestamp_seconds("second").alias("fetched_at"), "json_data")


def _prices(spark, wh):
    market = loads.final_table(spark, wh, "final_market")
    return sorted((r["response_id"], r["symbol"], r["price"]) for r in market.collect())


def test_late_second_and_corrected_responses_load_in_any_order(spark):
    first, third = _market(1, 0, BTC=1.0), _market(3, 120, BTC=3.0, ETH=3.5)
    late, second, corrected = _market(2, 60, BTC=2.0), _market(4, 30, ETH=4.0), _market(1, 0, BTC=1.5)
    wh = loads.Warehouse(tempfile.mkdtemp(prefix="moodtick-test-", dir="/tmp"))
    for rows in ([first, third], [first, late, third], [first, second, late, third], [corrected, second, late, third]):
        assert loads.load_runs(spark, wh, "listing_responses", _responses(spark, *rows)) > 0
        expected = sorted((r[0], c["symbol"], c["quote"]["USD"]["price"]) for r in rows for c in json.loads(r[2])["data"])
        assert _prices(spark, wh) == expected
    # Older runs that the source no longer holds stay, and nothing is left to do.
    assert loads.load_runs(spark, wh, "listing_responses", _responses(spark, third)) == 0
    assert _prices(spark, wh) == expected


def test_late_tweets_give_the_rows_of_one_load_in_time_order(spark, raw, lex):
    one = _load(spark, raw, lex)
    wh = _load(spark, raw.where(F.hour("fetched_at") != 10), lex, batches=2)
    loads.load_runs(spark, wh, "tweets", raw, lex=lex, batches=2)
    for table in ("final_tweets", "final_hashtags"):
        assert _rows(spark, wh, table) == _rows(spark, one, table)


def test_restart_in_smaller_batches_after_a_stop(spark):
    raw = _responses(spark, _market(1, 0, BTC=1.0), _market(2, 60, BTC=2.0), (3, 1_704_110_400, None))
    wh = loads.Warehouse(tempfile.mkdtemp(prefix="moodtick-test-", dir="/tmp"))
    with pytest.raises(loads.InterruptedLoad):
        loads.load_runs(spark, wh, "listing_responses", raw, interrupt_batch=0, interrupt="after_final_market")
    assert _prices(spark, wh) == []
    loads.load_runs(spark, wh, "listing_responses", raw, batches=3)
    assert _prices(spark, wh) == [(1, "BTC", 1.0), (2, "BTC", 2.0)]


def test_runs_follow_utc_whatever_the_local_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        wh = loads.Warehouse(tempfile.mkdtemp(prefix="moodtick-test-", dir="/tmp"))
        loads.load_runs(spark, wh, "listing_responses", _responses(spark, _market(1, 0, BTC=1.0)))
        assert _prices(spark, wh) == [(1, "BTC", 1.0)]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_tweets_of_all_batches_are_scored_in_one_pass(spark, raw, lex, monkeypatch):
    passes, stage = [], loads.social.stage_tweets
    monkeypatch.setattr(loads.social, "stage_tweets", lambda rows, lex: passes.append(rows) or stage(rows, lex))
    wh = _load(spark, raw, lex, batches=3)
    assert len(passes) == 1
    found = loads.final_table(spark, wh, "final_tweets")
    assert sorted(r.tweet_id for r in found.collect()) == ["1", "2", "3", "4"]
    # No row was replaced, so none has to move to be looked up among those that were.
    assert "Exchange hashpartitioning(tweet_id" not in found._jdf.queryExecution().executedPlan().toString()


def test_landed_csv_keeps_texts_that_look_like_null_marks(spark):
    texts = [None, "", "\\N", "\\\\N", "N", "\\", "a\\N", "\\Nb"]
    df = spark.createDataFrame([(i, x, t(10)) for i, x in enumerate(texts)], "i int, x string, at timestamp")
    folder = tempfile.mkdtemp(prefix="moodtick-test-", dir="/tmp")
    lake.write_hourly_csv(df, folder, "at")
    for back in (lake.read_hourly_csv(spark, folder, df.schema), lake.read_staged_csv(spark, folder, df.schema)):
        assert [r["x"] for r in back.orderBy("i").collect()] == texts


@pytest.mark.parametrize("write", [lake.write_hourly_csv, lake.write_hourly_json])
def test_small_runs_land_from_several_tasks_with_one_file_each(spark, write):
    df = spark.range(80).select("id", F.timestamp_seconds(F.col("id") % 40 * 3600).alias("at"))
    folder = tempfile.mkdtemp(prefix="moodtick-test-", dir="/tmp")
    write(df, folder, "at")
    files = [f.name for f in pathlib.Path(folder).rglob("part-*")]
    assert len(files) == 40
    assert len({name.split("-")[1] for name in files}) > 4


def test_a_row_with_text_goes_before_one_without_at_the_same_fetch(spark):
    rows = [("1", None, t(9), "7", "web", "en", metrics(1), None, *tags("none"), t(10)),
            ("1", "text", t(9), "7", "web", "en", metrics(1), None, *tags("some"), t(10))]
    got = tweet_hashtags(spark.createDataFrame(rows, TWEET_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("1", "some")]


def test_a_late_row_rewrites_its_own_keys_only(spark, raw, lex):
    wh = _load(spark, raw.where(F.hour("fetched_at") != 10), lex)
    loads.load_runs(spark, wh, "tweets", raw, lex=lex)
    rows = spark.read.parquet(wh.path("final_tweets"))
    late = rows.agg(F.max("load_batch")).first()[0]
    assert sorted(r.tweet_id for r in rows.where(F.col("load_batch") == late).collect()) == ["1", "2"]
    assert _rows(spark, wh, "final_tweets") == sorted(tuple(r) for r in final_tweets(raw, lex).collect())
    # Row 2 of a corrected run is gone, and so is the tweet.
    corrected = raw.where("id != '2' or hour(fetched_at) != 10")
    loads.load_runs(spark, wh, "tweets", corrected, lex=lex)
    assert _rows(spark, wh, "final_tweets") == sorted(tuple(r) for r in final_tweets(corrected, lex).collect())
