"""Quotes nearest to tweets, the compacted market table and the live view. All rows are made up."""

import datetime as dt
import json
import random
import tempfile

import pyarrow.dataset as ds
import pytest

from moodtick.operators import views
from moodtick.plans import compaction, dashboard
from moodtick.session import new_work_dir
from moodtick.sources.clustered import write_by_curve
from moodtick.sources.listings import flatten_listings, parse_responses
from moodtick.streaming import live

START = dt.datetime(2024, 1, 1)


def test_price_moves_equal_a_search_of_all_quotes(spark):
    draw = random.Random(4)
    minute = lambda: START + dt.timedelta(minutes=draw.randrange(0, 4000, 7))
    quotes = [(i, draw.choice("AB"), draw.choice([0.0, 1.0, 2.0, None]), minute(), draw.choice([1, 2, None]), "n") for i in range(60)]
    mentions = [(str(i), draw.choice("ABC"), minute() if i else None, 0.5) for i in range(200)]
    market = spark.createDataFrame(quotes, "response_id long, symbol string, price double, last_updated timestamp, cmc_rank long, name string")
    found = dashboard.price_moves(spark.createDataFrame(mentions, "tweet_id string, symbol string, created_at timestamp, compound double"), market)
    found = {r.tweet_id: r for r in found.collect()}
    assert len(found) == len(mentions)
    for key, symbol, at, _ in mentions:
        known = [(q[3], q[0], q[2]) for q in quotes if q[1] == symbol and q[2] is not None]
        before = max((q for q in known if at and q[0] <= at), default=(None,) * 3)
        later = min((q for q in known if at and q[0] >= at + dt.timedelta(hours=1)), key=lambda q: (q[0], -q[1]), default=(None,) * 3)
        change = later[2] / before[2] - 1 if later[2] is not None and before[2] else None
        assert tuple(found[key])[4:] == (before[2], before[0], later[2], later[0], change)


def test_either_column_skips_most_files(spark):
    rows = [(f"coin{i % 40:02d}" if i % 3 else "BTC", START + dt.timedelta(minutes=i * 7919 % 20_000), float(i)) for i in range(6400)]
    rows += [(None, None, None)] * 2
    df, path = spark.createDataFrame(rows, "symbol string, last_updated timestamp, price double"), new_work_dir(spark, "test")
    write_by_curve(df, path, ["symbol", "last_updated"], rows_per_file=100)
    assert sorted(map(str, spark.read.parquet(path).collect())) == sorted(map(str, df.collect()))
    files = list(ds.dataset(path, format="parquet").get_fragments())
    assert 50 <= len(files) <= 65
    day = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    wanted = [(ds.field("symbol") == "coin07"), (ds.field("last_updated") >= day) & (ds.field("last_updated") < day + dt.timedelta(hours=6))]
    for condition in wanted:
        # Fragments whose statistics rule out every row group are not read.
        assert sum(bool(f.split_by_row_group(condition)) for f in files) <= len(files) / 3


def test_compaction_keeps_every_row_and_hides_what_was_not_published(spark, monkeypatch):
    path = new_work_dir(spark, "test")
    rows = spark.createDataFrame([("BTC", START, 1.0)] * 3 + [("ETH", None, None)], "symbol string, last_updated timestamp, price double")
    everything = sorted(map(str, rows.collect()))
    compaction.compact(rows, path, ["symbol", "last_updated"])
    compaction.compact(compaction.read_compacted(spark, path), path, ["symbol", "last_updated"], rows_per_file=2)
    assert sorted(map(str, compaction.read_compacted(spark, path).collect())) == everything

    def stopped(*_args, **_more):
        raise RuntimeError("stopped")

    monkeypatch.setattr(compaction, "read_table_or_empty", stopped)
    with pytest.raises(RuntimeError):
        compaction.compact(rows.limit(1), path, ["symbol", "last_updated"])
    assert sorted(map(str, compaction.read_compacted(spark, path).collect())) == everything


def response(i, day, hour, price, symbol="BTC"):
    coin = {"symbol": symbol, "cmc_rank": 1 + i, "last_updated": f"{day}T{hour:02d}:20:00.000Z", "quote": {"USD": {"price": price}}}
    return i, dt.datetime(2024, 1, 1, 12, i), json.dumps({"data": [coin]})
