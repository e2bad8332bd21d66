"""The dashboard views as stored tables, brought up to date as hourly runs land.

A refresh takes the rows that came to or left the final tables since the last one.
Sums and counts by hour can be merged, so it adds up those rows alone, and writes
new rows of the views only for the hours that they change.  No text is scored
again and no older row is read, save for the hashtags of the last hour.  A refresh
counts once its log entry is written; what an interrupted one left stays hidden.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.functions.time import calendar_parts, hour_start
from moodtick.operators import views
from moodtick.operators.rows import descending_long, first_by
from moodtick.plans import loads
from moodtick.plans import warehouse as wh_tables
from moodtick.session import new_work_dir
from moodtick.sources import lake, tables

#: Final table, time and summed columns of each side of the hourly views.
SIDES = {
    "tweets": ("final_tweets", "created_at", ("neu", "pos", "neg", "compound", "retweets")),
    "posts": ("final_posts", "created_utc", ("neutral_score", "positive_score", "negative_score", "compound")),
    "market": ("final_market", "last_updated", ("price",)),
    "coin": ("final_market", "last_updated", ("price", "volume_24h", "market_cap", "cmc_rank")),
}
HOURLY = ("post_hourly_sentiment", "tweet_hourly_sentiment", "tweet_hourly_percent", "price_vs_sentiment")
SUMS = "side string, hour_start timestamp, measure string, total double, n bigint, refresh bigint"


def _log(spark: SparkSession, wh: loads.Warehouse) -> DataFrame:
    """Load batches that refreshes have taken in."""
    return lake.read_table_or_empty(spark, wh.path("views", "_log"), "load_batch bigint, refresh bigint")


def _committed(spark: SparkSession, wh: loads.Warehouse, table: str, schema: str) -> DataFrame:
    """Rows of the refreshes that were finished; there are a few for each hour."""
    done = F.broadcast(_log(spark, wh).select("refresh").distinct())
    return lake.read_table_or_empty(spark, wh.path("views", table), schema).join(done, "refresh", "left_semi")


def _hour_sums(changes: DataFrame, ts: str, sides: dict[str, tuple[str, ...]], held: dict[str, Column]) -> DataFrame:
    """Change of each hour's sum and count, for the rows themselves and for each column of every side.

    A side named in ``held`` has only the rows for which that is true.
    """
    change = F.col("change")
    measures = [F.struct(F.when(held.get(side, F.lit(True)), F.lit(side)).alias("side"), F.lit(name).alias("measure"), value.alias("value"))
                for side, columns in sides.items()
                for name, value in (("rows", F.lit(1.0)), *((c, F.col(c).cast("double")) for c in columns))]
    rows = changes.where(F.col(ts).isNotNull()).select(hour_start(ts).alias("hour_start"), "change", F.inline(F.array(*measures)))
    return rows.where("side is not null").groupBy("side", "hour_start", "measure").agg(
        F.sum(F.col("value") * change).alias("total"), F.sum(F.when(F.col("value").isNotNull(), change)).alias("n"))


def _hour_totals(sums: DataFrame) -> DataFrame:
    """All sums and counts of an hour in one row."""
    def of(side: str, measure: str, what: str) -> Column:
        return F.coalesce(F.sum(F.when((F.col("side") == side) & (F.col("measure") == measure), F.col(what))), F.lit(0))

    names = {f"{side}_{m}": (side, m) for side, (_, _, columns) in SIDES.items() for m in ("rows", *columns)}
    return sums.groupBy("hour_start").agg(*[of(*k, w).alias(f"{name}_{w}") for name, k in names.items() for w in ("total", "n")])


def _hourly_views(hours: DataFrame) -> dict[str, DataFrame]:
    """The hourly views from the totals of hours, with ``present`` false for hours that no longer have a row."""
    def mean(name: str) -> Column:
        return F.try_divide(f"{name}_total", f"{name}_n")

    def held(*sides: str) -> Column:
        return F.forall(F.array(*[F.col(f"{side}_rows_n") for side in sides]), lambda n: n > 0).alias("present")

    scores = list(views.MEAN_NAMES.values())
    tweet_means = [mean(f"tweets_{c}").alias(n) for c, n in zip(SIDES["tweets"][2], scores)]
    post_means = [mean(f"posts_{c}").alias(n) for c, n in zip(SIDES["posts"][2], scores)]
    count, part = F.col("tweets_rows_n"), {"neu": F.col("tweets_neu_total"), "pos": mean("tweets_pos"), "neg": mean("tweets_neg")}
    parts = [F.when(F.col(f"tweets_{c}_n") > 0, F.try_divide(v, count) * 100).alias(f"percent_{n}_score")
             for (c, v), n in zip(part.items(), ("neutral", "positive", "negative"))]
    retweets = F.when(F.col("tweets_retweets_n") > 0, F.col("tweets_retweets_total").cast("bigint")).alias("number_of_retweets")
    coin = [mean(f"coin_{c}").alias(n) for c, n in zip(SIDES["coin"][2], ("price", "volume", "market_cap", "rank"))]
    columns = {
        "post_hourly_sentiment": [*post_means, mean("market_price").alias("price"), held("posts", "market")],
        "tweet_hourly_sentiment": [*tweet_means, held("tweets", "market")],
        "tweet_hourly_percent": [*parts, retweets, held("tweets")],
        "price_vs_sentiment": [*tweet_means, *coin, held("tweets", "coin")],
    }
    return {name: hours.select("hour_start", *own) for name, own in columns.items()}


def refresh(spark: SparkSession, wh: loads.Warehouse, symbol: str = "BTC") -> bool:
    """Bring the five stored views up to date with the loaded runs. False if there was nothing to do."""
    seen = _log(spark, wh).select("load_batch").distinct()
    new = [r[0] for r in loads.all_batches(spark, wh).join(seen, "load_batch", "left_anti").collect()]  # a number for each load
    if not new:
        return False
    number = time.time_ns() // 1000
    sums = None
    for table, ts in dict.fromkeys((table, ts) for table, ts, _ in SIDES.values()):
        changes = loads.changes(spark, wh, table, seen, new)
        if ts in changes.columns:
            sides = {side: columns for side, (of, _, columns) in SIDES.items() if of == table}
            own = _hour_sums(changes, ts, sides, {"coin": F.col("symbol") == symbol} if "coin" in sides else {})
            sums = own if sums is None else sums.union(own)
    _write(sums, wh, "hour_sums", number)
    changed = spark.read.parquet(wh.path("views", "hour_sums")).where(F.col("refresh") == number)
    earlier = _committed(spark, wh, "hour_sums", SUMS).join(F.broadcast(changed.select("hour_start").distinct()), "hour_start", "left_semi")
    hours = _hour_totals(earlier.unionByName(changed)).persist()  # a row for each changed hour, which four views need
    for name, rows in _hourly_views(hours).items():
        _write(rows, wh, name, number)
    hours.unpersist()
    tweets, tags = (loads.final_table(spark, wh, t) for t in ("final_tweets", "final_hashtags"))
    newest = tweets.agg(F.max("created_at")).scalar()
    _write(views.hashtags_last_hour(tweets, tags, newest), wh, "hashtags_last_hour", number)
    log = spark.createDataFrame([(b, number) for b in new], "load_batch bigint, refresh bigint")
    log.coalesce(1).write.mode("append").parquet(wh.path("views", "_log"))
    return True


def _write(rows: DataFrame, wh: loads.Warehouse, table: str, number: int) -> None:
    rows.coalesce(1).withColumn("refresh", F.lit(number)).write.mode("append").partitionBy("refresh").parquet(wh.path("views", table))


def register_stored_views(spark: SparkSession, wh: loads.Warehouse) -> dict[str, DataFrame]:
    """Answer the five views by name in SQL from what refreshes stored; returns them by name, with ``row_time``."""
    stored = {}
    for name in HOURLY:
        rows = _committed(spark, wh, name, "hour_start timestamp, present boolean, refresh bigint")
        rows = first_by(rows, "hour_start", [descending_long("refresh")]).where("present").drop("present", "refresh")
        stored[name] = rows.withColumnRenamed("hour_start", "row_time")
        stored[name].select(*calendar_parts("row_time"), *rows.columns[1:]).createOrReplaceTempView(name)
    rows = _committed(spark, wh, "hashtags_last_hour", "date_created timestamp, hashtag string, count bigint, refresh bigint")
    rows = rows.where(F.col("refresh") == _log(spark, wh).agg(F.max("refresh")).scalar()).drop("refresh")
    rows.createOrReplaceTempView("hashtags_last_hour")
    return stored | {"hashtags_last_hour": rows.withColumnRenamed("date_created", "row_time")}


def refresh_dashboard(spark: SparkSession, root: str, refreshes: int = 2) -> DataFrame:
    """All runs land in time order in some groups, each followed by a refresh: every value of the five stored views."""
    wh = loads.Warehouse(new_work_dir(spark, "dashboard"))
    lex = wh_tables.lexicons(spark, root)
    sources = {s: tables.read_table(spark, root, s) for s in ("tweets", "forum_posts", "listing_responses")}
    runs = {s: loads.pending_runs(spark, wh, s, raw, checksums=True) for s, raw in sources.items()}
    hours = sorted(set().union(*runs.values()))
    for k in range(refreshes):
        group = set(hours[len(hours) * k // refreshes:len(hours) * (k + 1) // refreshes])
        for source, raw in sources.items():
            if own := {r: checksum for r, checksum in runs[source].items() if r in group}:
                loads.load_runs(spark, wh, source, raw, runs=own, lex=lex)
        refresh(spark, wh)
    out = []
    for name, rows in register_stored_views(spark, wh).items():
        hashtag = F.col("hashtag") if "hashtag" in rows.columns else F.lit("")
        measures = [c for c in rows.columns if c not in ("row_time", "hashtag")]
        values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])
        out.append(rows.select(F.lit(name).alias("view_name"), "row_time", hashtag.alias("hashtag"), F.inline(values)))
    result = out[0]
    for rows in out[1:]:
        result = result.union(rows)
    return result
