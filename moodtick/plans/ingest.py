"""Ingest jobs: hourly loads, replay after an interruption, landing round trips and clustered writes.

Each job writes under a fresh folder below the session's shared folder
(``spark.checkpoint.dir``) and returns what it reads back from the written
tables, so the result does not depend on in-memory lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodtick.functions.time import hour_start
from moodtick.operators import social
from moodtick.plans import loads
from moodtick.plans import warehouse as wh_tables
from moodtick.schemas import flat_schema
from moodtick.session import new_work_dir
from moodtick.sources import lake, tables
from moodtick.sources.candles import CANDLE_COLUMNS
from moodtick.sources.tables import settled

# Batches a full load is split into; every batch is one incremental step.
LOAD_BATCHES = 2


def _warehouse(spark: SparkSession, purpose: str) -> loads.Warehouse:
    return loads.Warehouse(new_work_dir(spark, purpose))


def load_tweets(spark: SparkSession, root: str, batches: int = LOAD_BATCHES) -> DataFrame:
    """Load every tweet run in time order; the final tweets table after the last run."""
    wh = _warehouse(spark, "load-tweets")
    loads.load_runs(spark, wh, "tweets", tables.tweets(spark, root), batches=batches,
                    lex=wh_tables.lexicons(spark, root))
    return loads.final_table(spark, wh, "final_tweets").select(*social.FINAL_TWEET_COLUMNS)


def load_posts(spark: SparkSession, root: str, batches: int = LOAD_BATCHES) -> DataFrame:
    """Load every forum-post run in time order; the final posts table after the last run."""
    wh = _warehouse(spark, "load-posts")
    loads.load_runs(spark, wh, "forum_posts", tables.forum_posts(spark, root), batches=batches,
                    lex=wh_tables.lexicons(spark, root))
    return loads.final_table(spark, wh, "final_posts").select(*social.FINAL_POST_COLUMNS)


def load_listings(spark: SparkSession, root: str, batches: int = LOAD_BATCHES) -> DataFrame:
    """Load every listing response; the final market table (one row per coin per snapshot)."""
    from moodtick.sources.listings import MARKET_COLUMNS

    wh = _warehouse(spark, "load-listings")
    loads.load_runs(spark, wh, "listing_responses", tables.listing_responses(spark, root), batches=batches)
    return loads.final_table(spark, wh, "final_market").select(*MARKET_COLUMNS)


def load_candles(spark: SparkSession, root: str, batches: int = LOAD_BATCHES) -> DataFrame:
    """Load every candle run; one row per closed (symbol, open_time) candle."""
    wh = _warehouse(spark, "load-candles")
    loads.load_runs(spark, wh, "candle_responses", tables.candle_responses(spark, root), batches=batches)
    facts = loads.final_table(spark, wh, "candle_facts")
    return facts.select(
        F.col("symbol_code").alias("symbol"), "open_time", "open", "high", "low", "close", "close_time",
        F.col("volume_last_1h").alias("volume_1h"), "quote_asset_volume", "number_of_trades",
    ).select(*CANDLE_COLUMNS)


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that the tweet and post loads set aside, with every rule they broke, from the tables beside the final ones."""
    wh = _warehouse(spark, "quarantine")
    lex = wh_tables.lexicons(spark, root)
    found = []
    for source in ("tweets", "forum_posts"):
        # Only rows that break a rule are of interest here, so the others need no load.
        loads.load_runs(spark, wh, source, loads.rule_breakers(tables.read_table(spark, root, source), source), lex=lex)
        found.append(loads.quarantined(spark, wh, source).select(
            F.lit(source).alias("source_table"), hour_start("fetched_at").alias("run_hour"), "id", "fetched_at",
            F.array_join("violations", ",").alias("broken_rules")))
    return found[0].union(found[1])


# Where each source's replay is interrupted: the batch index and the step after which it stops.
_INTERRUPTS = {
    "tweets": "after_final_tweets",
    "forum_posts": "after_final_posts",
    "listing_responses": "after_final_market",
    "candle_responses": "after_candle_facts",
}


def replay_hourly_loads(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Run the four loads batch by batch, stop one mid-write, restart, replay, and count the final tables.

    For every source: the first half of the runs is loaded; the next batch is
    interrupted after its first final write; the already committed runs are
    replayed (a no-op); then the load restarts from the first uncommitted run
    and finishes.  The counts equal those of one uninterrupted load.
    """
    wh = _warehouse(spark, "replay")
    lex = wh_tables.lexicons(spark, root)
    for source in loads.SOURCES:
        raw = tables.read_table(spark, root, source)
        runs = loads.pending_runs(spark, wh, source, raw)
        half = runs[: len(runs) // 2]
        rest = runs[len(runs) // 2:]
        needs = lex if loads.SOURCES[source].needs_lexicons else None
        loads.load_runs(spark, wh, source, raw, runs=half, batches=max(1, batches // 2), lex=needs)
        try:
            loads.load_runs(spark, wh, source, raw, runs=rest, batches=max(1, batches // 2), lex=needs,
                            interrupt_batch=0, interrupt=_INTERRUPTS[source])
        except loads.InterruptedLoad:
            pass
        loads.load_runs(spark, wh, source, raw, runs=half, batches=1, lex=needs)
        loads.load_runs(spark, wh, source, raw, batches=max(1, batches // 2), lex=needs)
    counts = [loads.final_table(spark, wh, t).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count") for t in loads.FINAL_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def staged_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Land staged tweets as hourly CSV and read them back with the staging types."""
    folder = new_work_dir(spark, "staged-csv")
    staged = social.stage_tweets(tables.tweets(spark, root), wh_tables.lexicons(spark, root))
    lake.write_hourly_csv(staged, folder, "fetched_at")
    back = lake.read_hourly_csv(spark, folder, loads.STAGED_TWEET_SCHEMA)
    return back.select(*loads.STAGED_TWEET_SCHEMA.fieldNames())


# Columns of the raw tweet landing files used by the incremental copy.
COPY_SCHEMA_DDL = ("tweet_id string, text string, created_at timestamp, source string, language string, "
                   "retweets bigint, fetched_at timestamp")


def copy_new_files(spark: SparkSession, root: str) -> DataFrame:
    """Copy landed run files into staging incrementally: early half, then the rest, then once more.

    One file per run hour lands in two waves; a copy runs after the first wave
    and twice after the second.  The manifest keeps every file from being
    copied twice.  Result: staged rows per run hour.
    """
    folder = new_work_dir(spark, "copy")
    landing, target = f"{folder}/landing", f"{folder}/staging"
    raw = tables.tweets(spark, root)
    flat = raw.select(
        F.col("id").alias("tweet_id"), "text", "created_at", "source", F.col("lang").alias("language"),
        F.col("public_metrics.retweet_count").alias("retweets"), "fetched_at")
    # Land with the columns in another order than the staging table: the copy binds by name.
    flat = flat.select("fetched_at", "retweets", "language", "source", "created_at", "text", "tweet_id")
    runs = [r["run_hour"] for r in raw.select(hour_start("fetched_at").alias("run_hour")).distinct()
            .orderBy("run_hour").collect()]
    cut = runs[len(runs) // 2] if runs else None
    schema = flat_schema(COPY_SCHEMA_DDL)
    first_wave = flat.where(hour_start("fetched_at") < F.lit(cut)) if cut is not None else flat
    lake.write_hourly_csv(first_wave, landing, "fetched_at")
    lake.copy_into(spark, landing, target, schema)
    if cut is not None:
        lake.write_hourly_csv(flat.where(hour_start("fetched_at") >= F.lit(cut)), landing, "fetched_at")
    lake.copy_into(spark, landing, target, schema)
    lake.copy_into(spark, landing, target, schema)
    staged = lake.copied_rows(spark, target, schema)
    return staged.groupBy(hour_start("fetched_at").alias("run_hour")).agg(F.count(F.lit(1)).alias("rows"))


REBUILT_SCHEMA = flat_schema("tweet_id string, text string, created_at timestamp, source string, language string, "
                             "retweets bigint, compound double, fetched_at timestamp")


def rebuild_staging(spark: SparkSession, root: str) -> DataFrame:
    """The tweet staging table, rebuilt with the hashtag table from landed files alone.

    Whole months are copied by their folders, and the latest month by a list of
    its files.  Of the tweets, the columns that later steps read are filled.
    """
    folder = new_work_dir(spark, "rebuild")
    staged = social.stage_tweets(tables.tweets(spark, root), wh_tables.lexicons(spark, root))
    staged = settled(staged, f"{folder}/scored")
    lake.write_hourly_csv(staged.drop("hashtags"), f"{folder}/tweets", "fetched_at")
    lake.write_hourly_csv(staged.where("hashtags is not null").select("tweet_id", F.col("hashtags").alias("hashtag"), "fetched_at"),
                          f"{folder}/hashtags", "fetched_at")
    filled = ["tweet_id", "text", "created_at", "retweets", "compound", "fetched_at"]
    for landed, table, schema, columns in (("tweets", "staging_tweets", REBUILT_SCHEMA, filled),
                                           ("hashtags", "staging_hashtags", loads.STAGED_HASHTAG_SCHEMA, None)):
        copy_months(spark, f"{folder}/{landed}", f"{folder}/{table}", schema, columns)
    return lake.copied_rows(spark, f"{folder}/staging_tweets", REBUILT_SCHEMA)


def copy_months(spark: SparkSession, landing: str, target: str, schema: StructType, columns: list[str] | None) -> None:
    """Copy landed files month by month: earlier months by folder, the latest by its list of files."""
    files = lake.list_files(spark, landing, ".csv").select("path", F.regexp_extract("path", r"year=(\d+)", 1).cast("int").alias("year"),
                                                           F.regexp_extract("path", r"month=(\d+)", 1).cast("int").alias("month"))
    months = [tuple(r) for r in files.select("year", "month").distinct().orderBy("year", "month").collect()]
    for year, month in months[:-1]:
        lake.copy_into(spark, f"{landing}/year={year}/month={month}", target, schema, columns)
    for year, month in months[-1:]:
        latest = files.where((F.col("year") == year) & (F.col("month") == month)).collect()
        lake.copy_into(spark, [r.path for r in latest], target, schema, columns)


def cluster_tweet_facts(spark: SparkSession, root: str) -> DataFrame:
    """Write final tweets partitioned by creation date, time-sorted inside files; summarise the read-back."""
    folder = new_work_dir(spark, "clustered-tweets")
    lex = wh_tables.lexicons(spark, root)
    first = social.first_landed_tweets(tables.tweets(spark, root))
    write_clustered(first, folder, "created_at", lambda rows: social.final_tweets_from_rows(rows, lex))
    back = spark.read.parquet(folder)
    return back.groupBy("created_date").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )


def write_clustered(df: DataFrame, path: str, ts: str, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Write ``df`` partitioned by the UTC date of ``ts``, rows ordered by ``ts`` inside every file.

    A range repartition on ``(date, ts)`` gives each task a contiguous time
    slice, so each date folder holds few files whose min/max statistics do
    not overlap, which lets readers skip files by time.  Adaptive execution
    joins small slices, so the number of files follows the data.

    Finding the ranges reads ``df`` once more.  Costly columns are therefore
    left to ``finish``, which completes the rows of each slice and keeps ``ts``.
    """
    laid = finish(df.repartitionByRange(F.to_date(ts), ts))
    laid = laid.withColumn("created_date", F.to_date(ts)).sortWithinPartitions("created_date", ts)
    laid.write.mode("overwrite").partitionBy("created_date").parquet(path)
