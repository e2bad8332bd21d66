import json
import tempfile

from pyspark.sql import functions as F

from moodtick.functions.json import json_field
from moodtick.plans.catalog import register_warehouse
from moodtick.sources.payloads import read_listing_files, read_post_records, read_tweet_responses


def test_tweet_responses_flatten_to_rows(spark):
    folder = tempfile.mkdtemp(prefix="moodtick-payload-", dir="/tmp")
    # Made-up search responses.
    docs = [{"data": [{"id": "1", "text": "a", "created_at": "2024-01-01T00:00:00.000Z",
                       "public_metrics": {"retweet_count": 1}}, {"id": "2", "text": "b"}]},
            {"data": [{"id": "3", "entities": {"hashtags": [{"tag": "BTC"}]}}]}]
    with open(f"{folder}/r.json", "w") as f:
        f.write("\n".join(json.dumps(d) for d in docs))
    rows = read_tweet_responses(spark, folder).collect()
    assert [r["id"] for r in rows] == ["1", "2", "3"]
    assert rows[0]["public_metrics"]["retweet_count"] == 1 and rows[2]["entities"]["hashtags"][0]["tag"] == "BTC"


def test_post_records_bind_by_name(spark):
    folder = tempfile.mkdtemp(prefix="moodtick-payload-", dir="/tmp")
    with open(f"{folder}/p.json", "w") as f:
        f.write(json.dumps({"title": "t", "created_utc": 5, "id": "x", "author": "me"}))
    r = read_post_records(spark, folder).first()
    assert (r["id"], r["author"], r["created_utc"]) == ("x", "me", 5)


def test_listing_files_keep_whole_document(spark):
    folder = tempfile.mkdtemp(prefix="moodtick-payload-", dir="/tmp")
    with open(f"{folder}/a.json", "w") as f:
        json.dump({"data": [{"symbol": "BTC", "cmc_rank": 1.9}]}, f, indent=2)
    with open(f"{folder}/b.json", "w") as f:
        f.write("null")
    rows = read_listing_files(spark, folder).select(
        "source_file", json_field("json_data", "$.data[0].symbol", "string").alias("s"),
        json_field("json_data", "$.data[0].cmc_rank", "bigint").alias("r")).collect()
    got = sorted((r["source_file"].rsplit("/", 1)[-1], r["s"], r["r"]) for r in rows)
    assert got == [("a.json", "BTC", 1), ("b.json", None, None)]


def test_register_warehouse_exposes_views(spark, small_root):
    names = register_warehouse(spark, small_root)
    assert {"price_vs_sentiment", "tweet_hourly_percent", "final_tweets"} <= set(names)
    assert spark.sql("SELECT count(*) AS n FROM tweet_hourly_percent").first()["n"] > 0
    assert spark.table("final_tweets").where(F.col("tweet_id").isNull()).count() == 0
