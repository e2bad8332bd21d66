"""Hourly incremental loads into the warehouse, safe to replay and to restart.

A *run* is one UTC hour of fetches of one source, named by its first epoch
second.  Runs are loaded in time order, a batch of consecutive runs at a time,
and every batch goes through the same steps:

1. **land** the run's rows as files filed by run hour (re-landing a run
   replaces its folder); tweets of all batches land together, so that their
   table is read and scored in one pass;
2. **stage** by reading the landed files back with a fixed schema;
3. **gate**: count staged rows per run; runs without rows are not promoted;
4. **quarantine** rows breaking the not-null rules;
5. **promote** what the batch changes, into the batch's own partition
   (``load_batch``) of each final table;
6. **commit** the batch's runs to the commit log, with a checksum of their rows.

A run whose rows equal its checksum is skipped; one that is new, late or corrected
is loaded, and no other.  The row of a key is the first-landed one.  Runs in time
order append the keys that are new.  A late or corrected run decides its own keys
again, from the staged rows of all runs in force, and lists the rows that are no
longer the first in a ``_replaced`` table.  The final tables therefore always equal
one load of all runs in time order, at a cost that follows the changed rows.
Batch numbers are never used twice, so what an interrupted batch wrote stays hidden.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodtick.schemas import flat_schema

from moodtick.functions.time import hour_start
from moodtick.operators import market as market_ops
from moodtick.operators import errors, quality, social
from moodtick.operators.rows import descending_long, first_by
from moodtick.sources import candles as candle_source
from moodtick.sources import lake
from moodtick.sources import listings as listing_source
from moodtick.sources.lexicons import Lexicons

COMMIT_LOG = "_committed_runs"
COMMIT_SCHEMA = "source string, run_hour timestamp, load_batch bigint, status string, checksum string"

STAGED_TWEET_SCHEMA = flat_schema(
    "tweet_id string, text string, clean_text string, created_at timestamp, source string, language string, "
    "retweets bigint, replies bigint, likes bigint, quote_count bigint, neu double, pos double, neg double, "
    "compound double, location string, latitude double, longitude double, hashtags string, fetched_at timestamp")
LANDED_TWEET_SCHEMA = StructType([*STAGED_TWEET_SCHEMA.fields, *flat_schema("measured boolean").fields])
STAGED_HASHTAG_SCHEMA = flat_schema("tweet_id string, hashtag string, fetched_at timestamp")
# The post CSV keeps the historical column order (author first); it is read back by name.
POST_CSV_COLUMNS = ("author", "created_utc", "reddit_post_id", "title", "neu", "pos", "neg", "compound",
                    "fetched_at", "score")
STAGED_POST_SCHEMA = flat_schema(
    "reddit_post_id string, created_utc timestamp, author string, title string, neu double, pos double, "
    "neg double, compound double, fetched_at timestamp, score bigint")
RAW_RESPONSE_SCHEMA = flat_schema(
    "response_id bigint, fetched_at timestamp, json_data string")
RAW_CANDLE_SCHEMA = flat_schema(
    "response_id bigint, symbol string, interval string, fetched_at timestamp, payload string")

#: Source and key of each final table; snapshot tables have no key and keep every row.
TABLES = {
    "final_tweets": ("tweets", ["tweet_id"]),
    "final_hashtags": ("tweets", ["tweet_id"]),
    "final_posts": ("forum_posts", ["reddit_post_id"]),
    "final_market": ("listing_responses", []),
    "final_coin_tags": ("listing_responses", []),
    "candle_facts": ("candle_responses", ["symbol_code", "open_time"]),
}
FINAL_TABLES = tuple(TABLES)


class InterruptedLoad(RuntimeError):
    """Raised to stop a batch part-way, as a crash would."""


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one warehouse: landing lake, final tables and the commit log."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])


@dataclass(frozen=True)
class Batch:
    """Consecutive runs loaded together: the checksum of each run by its epoch second, in time order."""

    source: str
    checksums: dict[int, str]
    load_batch: int

    @property
    def runs(self) -> list[int]:
        return list(self.checksums)


def run_of(ts: Column | str) -> Column:
    """The run that a fetch time belongs to."""
    return F.unix_seconds(hour_start(ts))


def committed(spark: SparkSession, wh: Warehouse, source: str | None = None) -> DataFrame:
    """The log row in force for each run: that of its latest batch."""
    log = _log(spark, wh, source)
    return first_by(log, ["source", "run_hour"], [descending_long("load_batch")])


def _log(spark: SparkSession, wh: Warehouse, source: str | None) -> DataFrame:
    log = lake.read_table_or_empty(spark, wh.path(COMMIT_LOG), COMMIT_SCHEMA)
    return log if source is None else log.where(F.col("source") == source)


def _of_runs_in_force(spark: SparkSession, wh: Warehouse, table: str, source: str, schema: str = "") -> DataFrame:
    """Rows that runs left in a table with ``fetched_at``, each from the latest batch of its run."""
    rows = lake.read_table_or_empty(spark, wh.path(table), f"{schema}fetched_at timestamp, load_batch bigint")
    log = committed(spark, wh, source).select("load_batch", F.unix_seconds("run_hour").alias("run"))
    return rows.withColumn("run", run_of("fetched_at")).join(F.broadcast(log), ["load_batch", "run"], "left_semi")


def read_final(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    """A final table as committed batches left it, with the batch of each row."""
    source, keys = TABLES[table]
    if not keys:
        return _of_runs_in_force(spark, wh, table, source).drop("run", "fetched_at")
    types = ", ".join(f"{k} {'timestamp' if k == 'open_time' else 'string'}" for k in keys)
    done = F.broadcast(_log(spark, wh, source).select("load_batch").distinct())  # a row for each load
    rows = lake.read_table_or_empty(spark, wh.path(table), f"{types}, load_batch bigint").join(done, "load_batch", "left_semi")
    gone = lake.read_table_or_none(spark, wh.path(f"{table}_replaced"))
    if gone is None:  # the table is whole as it is, without a join that would move all of it
        return rows.select(*keys, "load_batch", *[c for c in rows.columns if c not in (*keys, "load_batch")])
    gone = gone.join(done, "load_batch", "left_semi").select(*keys, F.col("replaced").alias("load_batch"))
    return rows.join(gone, [*keys, "load_batch"], "left_anti")


def all_batches(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """``load_batch`` of every committed load of any source."""
    return _log(spark, wh, None).select("load_batch").distinct()


def changes(spark: SparkSession, wh: Warehouse, table: str, seen: DataFrame, new: list[int]) -> DataFrame:
    """Rows that came to a final table (``change`` 1) or left it (-1) with the batches ``new``, after those in ``seen``.

    The numbers of batches are named, so that only the partitions of these are read.
    """
    source, keys = TABLES[table]
    came, went = F.lit(1).alias("change"), F.lit(-1).alias("change")
    seen = F.broadcast(seen.select("load_batch"))
    if keys:
        added = read_final(spark, wh, table).where(F.col("load_batch").isin(new))
        types = ", ".join(f"{k} string" for k in keys)
        gone = lake.read_table_or_empty(spark, wh.path(f"{table}_replaced"), f"{types}, replaced bigint, load_batch bigint")
        gone = gone.where(F.col("load_batch").isin(new)).select(*keys, F.col("replaced").alias("load_batch")).join(seen, "load_batch", "left_semi")
        left = [r[0] for r in gone.select("load_batch").distinct().collect()]
        rows = lake.read_table_or_empty(spark, wh.path(table), f"{types}, load_batch bigint").where(F.col("load_batch").isin(left))
        return added.select("*", came).unionByName(rows.join(gone, [*keys, "load_batch"], "left_semi").select("*", went))
    log = _log(spark, wh, source).select("load_batch", F.unix_seconds("run_hour").alias("run"))
    now = first_by(log, "run", [descending_long("load_batch")])
    then = first_by(log.join(seen, "load_batch", "left_semi"), "run", [descending_long("load_batch")])
    rows = lake.read_table_or_empty(spark, wh.path(table), "fetched_at timestamp, load_batch bigint").withColumn("run", run_of("fetched_at"))
    moved = now.join(then, ["run", "load_batch"], "left_anti").select("*", came).union(
        then.join(now, ["run", "load_batch"], "left_anti").select("*", went))
    return rows.join(F.broadcast(moved), ["run", "load_batch"])


def _promote(spark: SparkSession, wh: Warehouse, table: str, batch: Batch, staging: str, candidates: Callable[[DataFrame], DataFrame],
             order: list[str], shape: Callable[[DataFrame], DataFrame]) -> None:
    """Write what a batch changes in a keyed final table.

    ``candidates`` picks and names the staged rows that may load, ``order`` tells
    which of them comes first, and ``shape`` gives rows the columns of the table.
    """
    source, keys = TABLES[table]
    new = candidates(read_final_uncommitted(spark, wh, staging, batch))
    current = read_final(spark, wh, table)
    later = committed(spark, wh, source).where(F.unix_seconds("run_hour") >= batch.runs[0])
    if later.isEmpty():
        first = first_by(new, keys, order)
        _write_partition(shape(first).join(current.select(*keys), keys, "left_anti"), wh, table, batch)
        return
    known = _of_runs_in_force(spark, wh, staging, source)
    old = candidates(known.where(F.col("run").isin(batch.runs)))
    kept = candidates(known.where(~F.col("run").isin(batch.runs)))
    touched = new.select(*keys).union(old.select(*keys)).distinct()
    first = first_by(kept.join(touched, keys, "left_semi").select(*new.columns).union(new), keys, order)
    decided = shape(first)
    same = [F.xxhash64(*decided.columns).alias("same"), *keys]
    current = current.join(touched, keys, "left_semi")
    _write_partition(decided.withColumn("same", same[0]).join(current.select(*same), ["same", *keys], "left_anti").select(
        *decided.columns), wh, table, batch)
    replaced = current.withColumn("same", same[0]).join(decided.select(*same), ["same", *keys], "left_anti")
    _write_partition(replaced.select(*keys, F.col("load_batch").alias("replaced")), wh, f"{table}_replaced", batch)


def _write_partition(df: DataFrame, wh: Warehouse, table: str, batch: Batch) -> None:
    out = df.withColumn("load_batch", F.lit(batch.load_batch).cast("bigint"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_batch")
     .parquet(wh.path(table)))


def _commit(spark: SparkSession, wh: Warehouse, batch: Batch, failed: list[int]) -> None:
    rows = [(batch.source, run, batch.load_batch, "failed" if run in failed else "loaded", checksum)
            for run, checksum in batch.checksums.items()]
    log = spark.createDataFrame(rows, "source string, run bigint, load_batch bigint, status string, checksum string")
    log = log.withColumn("run_hour", F.timestamp_seconds("run")).drop("run")
    # One file, so that a batch is committed as a whole.
    log.coalesce(1).write.mode("append").partitionBy("source", "load_batch").parquet(wh.path(COMMIT_LOG))


def _gate(staged: DataFrame, batch: Batch, weight: Column | None = None) -> list[int]:
    """Runs of the batch whose staged row count is zero (they are not promoted)."""
    counts = quality.row_counts_by_run(staged, batch.source, weight=weight)
    passed = {r["run"] for r in counts.where(F.col("passed")).select(F.unix_seconds("run_hour").alias("run")).collect()}
    return [r for r in batch.runs if r not in passed]


def _in_runs(ts: Column | str, runs: list[int]) -> Column:
    return run_of(ts).isin(runs)


def _batch_rows(raw: DataFrame, batch: Batch) -> DataFrame:
    """Raw rows of a batch. The plain time range lets the scan skip files and row groups."""
    first, end = (F.timestamp_seconds(F.lit(s)) for s in (batch.runs[0], batch.runs[-1] + 3600))
    return raw.where((F.col("fetched_at") >= first) & (F.col("fetched_at") < end) & _in_runs("fetched_at", batch.runs))


def _run_folders(landing: str, runs: list[int]) -> list[str]:
    return [lake.run_folder(landing, datetime.fromtimestamp(run, timezone.utc)) for run in runs]


def _read_run_folders(spark: SparkSession, landing: str, runs: list, schema: StructType,
                      by_name: bool = False) -> DataFrame:
    """Read back the landed CSV folders of the given runs only (no listing of the whole lake)."""
    folders = _run_folders(landing, runs)
    if not folders:
        return spark.createDataFrame([], schema)
    if by_name:
        return lake.read_staged_csv(spark, folders, schema).drop("source_file")
    return lake.read_hourly_csv(spark, folders, schema)


def _read_run_json(spark: SparkSession, landing: str, runs: list, schema: StructType) -> DataFrame:
    """Read back the landed JSON folders of the given runs only."""
    folders = _run_folders(landing, runs)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("timestampFormat", lake.CSV_OPTIONS["timestampFormat"]).json(folders)


# What a row must have, by the name of the landed column; ids and times are always there.
TWEET_RULES = {"id": "tweet_id is null", "text": "text is null", "source": "source is null",
               "public_metrics": "not measured", "created_at": "created_at is null"}
POST_RULES = {"id": "reddit_post_id is null", "author": "author is null", "title": "title is null",
              "created_utc": "created_utc is null"}


def _violations(rules: dict[str, str]) -> Column:
    return F.array_compact(F.array(*[F.when(F.expr(broken), F.lit(f"not_null:{name}")) for name, broken in rules.items()]))


def _broken(staged: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Staged rows that break a rule, with all rules that they break."""
    return staged.withColumn("violations", _violations(rules)).where(F.size("violations") > 0)


# ---------------------------------------------------------------- tweets ---

def _land_tweets(wh: Warehouse, rows: DataFrame, lex: Lexicons, batches: int) -> None:
    # Null metrics break a rule, null fields in metrics do not, so the files say which it is.
    rows = rows.withColumn("id", F.struct("id", F.col("public_metrics").isNotNull().alias("measured")))
    staged = social.stage_tweets(rows, lex).select("tweet_id.id", "tweet_id.measured", "*")
    lake.write_hourly_csv(staged.drop("tweet_id").withColumnRenamed("id", "tweet_id").select(*LANDED_TWEET_SCHEMA.fieldNames()),
                          wh.path("landing", "tweets"), "fetched_at", batches)


def _tweet_batch(spark: SparkSession, wh: Warehouse, raw: DataFrame, batch: Batch, lex: Lexicons,
                 interrupt: str | None) -> None:
    landing = wh.path("landing", "tweets")
    staged = _to_staging(spark, wh, "staging_tweets", batch,
                         _read_run_folders(spark, landing, batch.runs, LANDED_TWEET_SCHEMA))
    failed = _gate(staged, batch)
    _write_partition(_broken(staged, TWEET_RULES), wh, "quarantine_tweets", batch)

    def valid(rows: DataFrame) -> DataFrame:
        return rows.where(F.size(_violations(TWEET_RULES)) == 0).select(*STAGED_TWEET_SCHEMA.fieldNames())

    _promote(spark, wh, "final_tweets", batch, "staging_tweets", valid, ["fetched_at", "text", "retweets"],
             lambda rows: rows.withColumn("text", F.col("clean_text")).select(*social.FINAL_TWEET_COLUMNS))
    if interrupt == "after_final_tweets":
        raise InterruptedLoad(f"stopped in batch {batch.load_batch}")

    # Hashtags are landed as files of their own, and judged by tweet id alone.
    tags = wh.path("landing", "hashtags")
    lake.write_hourly_csv(staged.where("hashtags is not null").select(
        "tweet_id", F.col("hashtags").alias("hashtag"), "fetched_at"), tags, "fetched_at")
    held = {r[0] for r in staged.where("hashtags is not null").select(run_of("fetched_at")).distinct().collect()}
    _to_staging(spark, wh, "staging_hashtags", batch,
                _read_run_folders(spark, tags, [r for r in batch.runs if r in held], STAGED_HASHTAG_SCHEMA))
    _promote(spark, wh, "final_hashtags", batch, "staging_hashtags", lambda rows: rows.select(*STAGED_HASHTAG_SCHEMA.fieldNames()),
             ["fetched_at", "hashtag"], lambda rows: rows.select("tweet_id", "hashtag"))
    _commit(spark, wh, batch, failed)


# ----------------------------------------------------------------- posts ---

def _post_batch(spark: SparkSession, wh: Warehouse, raw: DataFrame, batch: Batch, lex: Lexicons,
                interrupt: str | None) -> None:
    rows = _batch_rows(raw, batch)
    landing = wh.path("landing", "forum_posts")
    lake.write_hourly_csv(_stage_posts_with_score(rows, lex).select(*POST_CSV_COLUMNS), landing, "fetched_at")
    staged = _to_staging(spark, wh, "staging_posts", batch,
                         _read_run_folders(spark, landing, batch.runs, STAGED_POST_SCHEMA, by_name=True))
    failed = _gate(staged, batch)
    _write_partition(_broken(staged, POST_RULES), wh, "quarantine_posts", batch)

    def valid(rows: DataFrame) -> DataFrame:
        return rows.where(F.size(_violations(POST_RULES)) == 0).select(*STAGED_POST_SCHEMA.fieldNames())

    _promote(spark, wh, "final_posts", batch, "staging_posts", valid, ["fetched_at", "title", "score"], lambda rows: rows.select(
        "reddit_post_id", "created_utc", F.col("author").alias("post_author"), "title",
        F.col("neu").alias("neutral_score"), F.col("neg").alias("negative_score"),
        F.col("pos").alias("positive_score"), "compound"))
    if interrupt == "after_final_posts":
        raise InterruptedLoad(f"stopped in batch {batch.load_batch}")
    _commit(spark, wh, batch, failed)


def _stage_posts_with_score(rows: DataFrame, lex: Lexicons) -> DataFrame:
    from moodtick.operators.sentiment import with_scores

    staged = rows.select(
        F.col("id").alias("reddit_post_id"), F.timestamp_seconds("created_utc").alias("created_utc"),
        "author", "title", "fetched_at", "score")
    return with_scores(staged, "title", lex)


# -------------------------------------------------------------- listings ---

def _listing_batch(spark: SparkSession, wh: Warehouse, raw: DataFrame, batch: Batch, lex: Lexicons | None,
                   interrupt: str | None) -> None:
    rows = _batch_rows(raw, batch)
    landing = wh.path("landing", "listing_responses")
    lake.write_hourly_json(rows.select("response_id", "fetched_at", "json_data"), landing, "fetched_at")
    responses = _read_run_json(spark, landing, batch.runs, RAW_RESPONSE_SCHEMA)
    _write_partition(errors.listing_errors(responses.withColumn("attempt", F.lit(1))), wh, "listing_errors", batch)
    parsed = listing_source.parse_responses(responses)
    _write_partition(parsed, wh, "raw_listings", batch)
    parsed = read_final_uncommitted(spark, wh, "raw_listings", batch)

    n = F.coalesce(F.size(F.try_variant_get("json_data", "$.data", "array<variant>")), F.lit(0))
    failed = _gate(parsed, batch, weight=n)
    good = parsed.where(~_in_runs("fetched_at", failed)) if failed else parsed
    _write_partition(listing_source.flatten_listings(good, extra=("fetched_at",)), wh, "final_market", batch)
    if interrupt == "after_final_market":
        raise InterruptedLoad(f"stopped in batch {batch.load_batch}")
    _write_partition(listing_source.listing_tags(good, extra=("fetched_at",)), wh, "final_coin_tags", batch)
    _commit(spark, wh, batch, failed)


def _to_staging(spark: SparkSession, wh: Warehouse, table: str, batch: Batch, landed: DataFrame) -> DataFrame:
    """Copy the batch's landed files into its staging partition once; later steps read that."""
    _write_partition(landed, wh, table, batch)
    return read_final_uncommitted(spark, wh, table, batch)


def read_final_uncommitted(spark: SparkSession, wh: Warehouse, table: str, batch: Batch) -> DataFrame:
    """The partition a batch has just written, read back to cut the lineage."""
    return spark.read.parquet(wh.path(table)).where(F.col("load_batch") == batch.load_batch).drop("load_batch")


# --------------------------------------------------------------- candles ---

def _candle_batch(spark: SparkSession, wh: Warehouse, raw: DataFrame, batch: Batch, lex: Lexicons | None,
                  interrupt: str | None) -> None:
    rows = _batch_rows(raw, batch)
    landing = wh.path("landing", "candle_responses")
    lake.write_hourly_json(rows.select("response_id", "symbol", "interval", "fetched_at", "payload"), landing,
                           "fetched_at")
    responses = _read_run_json(spark, landing, batch.runs, RAW_CANDLE_SCHEMA)
    _write_partition(errors.candle_errors(responses.withColumn("attempt", F.lit(1))), wh, "candle_errors", batch)
    candles = candle_source.read_candles(responses)
    failed = _gate(candle_source.candle_arrays(responses), batch,
                   weight=F.coalesce(F.size("candles"), F.lit(0)))
    good = candles.where(~_in_runs("fetched_at", failed)) if failed else candles
    closed = good.where("is_closed").withColumn("volume_1h", F.col("volume"))
    _to_staging(spark, wh, "staging_candles", batch, closed.withColumn("symbol_code", F.col("symbol")))
    _promote(spark, wh, "candle_facts", batch, "staging_candles", lambda rows: rows.drop("load_batch", "run"),
             ["fetched_at", "response_id"], market_ops.candle_facts)
    if interrupt == "after_candle_facts":
        raise InterruptedLoad(f"stopped in batch {batch.load_batch}")
    _commit(spark, wh, batch, failed)


@dataclass(frozen=True)
class Source:
    name: str
    needs_lexicons: bool
    load_batch: Callable
    land: Callable | None = None  #: lands the rows of all batches, for a source whose batches don't land their own


SOURCES = {
    "tweets": Source("tweets", True, _tweet_batch, _land_tweets),
    "forum_posts": Source("forum_posts", True, _post_batch),
    "listing_responses": Source("listing_responses", False, _listing_batch),
    "candle_responses": Source("candle_responses", False, _candle_batch),
}


def _pending(spark: SparkSession, wh: Warehouse, source: str, raw: DataFrame, runs: list[int] | dict[int, str] | None = None,
             since: int | None = None) -> dict[int, str]:
    """Checksum of each run to load, in time order. The driver holds two values for each changed hour, never rows."""
    if isinstance(runs, dict):
        live = {r["run"]: r["checksum"] for r in committed(spark, wh, source).where(F.unix_seconds("run_hour").isin(list(runs))).select(
            F.unix_seconds("run_hour").alias("run"), "checksum").collect()}
        return {run: runs[run] for run in sorted(runs) if live.get(run) != runs[run]}
    wanted = None if runs is None else set(runs)
    seen = raw.where("fetched_at is not null")
    if since is not None:
        seen = seen.where(F.col("fetched_at") >= F.timestamp_seconds(F.lit(since)))
    total = F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))
    sums = seen.groupBy(run_of("fetched_at").alias("run")).agg(F.concat_ws(":", F.count("*"), total).alias("checksum"))
    live = committed(spark, wh, source).select(F.unix_seconds("run_hour").alias("run"), "checksum")
    changed = sums.join(live, ["run", "checksum"], "left_anti").orderBy("run").collect()
    return {r["run"]: r["checksum"] for r in changed if wanted is None or r["run"] in wanted}


def pending_runs(spark: SparkSession, wh: Warehouse, source: str, raw: DataFrame, checksums: bool = False) -> list[int] | dict[int, str]:
    """Runs to load, in time order: new, late and corrected ones. With ``checksums``, those of their rows by run."""
    found = _pending(spark, wh, source, raw)
    return found if checksums else list(found)


def load_runs(spark: SparkSession, wh: Warehouse, source: str, raw: DataFrame, runs: list[int] | dict[int, str] | None = None,
              batches: int = 1, lex: Lexicons | None = None, interrupt_batch: int | None = None,
              interrupt: str | None = None, since: int | None = None) -> int:
    """Load the given (or all) new and changed runs of one source in ``batches`` consecutive batches.

    ``raw`` holds all rows of each run it has; runs it no longer has stay as they
    are.  Rows without a fetch time
    belong to no run.  Runs that come with the checksums of ``pending_runs`` are
    not summed up again.  A scheduled load names the epoch second ``since`` which
    runs may have changed, so that older rows are not read.  Returns the number
    of batches run.  ``interrupt_batch``/``interrupt`` stop the given batch
    part-way, as a crash would.
    """
    src = SOURCES[source]
    todo = _pending(spark, wh, source, raw, runs, since)
    if not todo:
        return 0
    if src.needs_lexicons and lex is None:
        raise ValueError(f"{source} loads need lexicons")
    size = max(1, -(-len(todo) // max(1, batches)))
    chunks = [list(todo)[i:i + size] for i in range(0, len(todo), size)]
    log = lake.read_table_or_empty(spark, wh.path(COMMIT_LOG), COMMIT_SCHEMA)
    number = max(time.time_ns() // 1000, (log.agg(F.max("load_batch")).first()[0] or 0) + 1)
    if src.land:
        src.land(wh, _batch_rows(raw, Batch(source, todo, number)), lex, len(chunks))
    for k, chunk in enumerate(chunks):
        batch = Batch(source, {run: todo[run] for run in chunk}, number + k)
        src.load_batch(spark, wh, raw, batch, lex, interrupt if k == interrupt_batch else None)
    return len(chunks)


def rule_breakers(raw: DataFrame, source: str) -> DataFrame:
    """Landed rows that the load of their source would set aside."""
    columns = {"tweets": ("text", "source", "public_metrics"), "forum_posts": ("author", "title")}[source]
    return raw.where(F.exists(F.array(*[F.col(c).isNull() for c in columns]), lambda missing: missing))


def quarantined(spark: SparkSession, wh: Warehouse, source: str) -> DataFrame:
    """``id, fetched_at, violations`` of the rows that the runs in force of tweets or posts set aside."""
    table, key = {"tweets": ("quarantine_tweets", "tweet_id"), "forum_posts": ("quarantine_posts", "reddit_post_id")}[source]
    rows = _of_runs_in_force(spark, wh, table, source, f"{key} string, violations array<string>, ")
    return rows.select(F.col(key).alias("id"), "fetched_at", "violations")


def final_table(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    """A final table as readers see it: committed batches only, without the batch column."""
    return read_final(spark, wh, table).drop("load_batch")
