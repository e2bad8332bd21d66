"""Compaction of the market table, which hourly loads leave in many small files.

Each compaction writes a new generation in a folder of its own, and then names it
in a log.  Readers take the last one named, so a stop midway changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.plans import loads
from moodtick.session import new_work_dir
from moodtick.sources import tables
from moodtick.sources.clustered import ROWS_PER_FILE, write_by_curve
from moodtick.sources.lake import read_table_or_empty

GENERATIONS = "number bigint, folder string"


def compact(rows: DataFrame, path: str, columns: list[str], rows_per_file: int = ROWS_PER_FILE) -> None:
    """Store all ``rows`` as the table's next generation, laid out on ``columns``."""
    spark, folder = rows.sparkSession, f"generation-{uuid.uuid4().hex}"
    write_by_curve(rows, f"{path}/{folder}", columns, rows_per_file)
    last = read_table_or_empty(spark, f"{path}/log", GENERATIONS).agg(F.max("number")).first()[0]
    spark.createDataFrame([((last or 0) + 1, folder)], GENERATIONS).coalesce(1).write.mode("append").parquet(f"{path}/log")


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """The table as its last whole compaction left it."""
    log = spark.read.schema(GENERATIONS).parquet(f"{path}/log")
    return spark.read.parquet(f"{path}/{log.agg(F.max_by('folder', 'number')).first()[0]}")


def compact_market_history(spark: SparkSession, root: str) -> DataFrame:
    """Load all listings run by run, compact the market table, and summarise it by symbol and day from the new files."""
    folder = new_work_dir(spark, "compact")
    wh = loads.Warehouse(f"{folder}/warehouse")
    loads.load_runs(spark, wh, "listing_responses", tables.listing_responses(spark, root), batches=2)
    compact(loads.final_table(spark, wh, "final_market"), f"{folder}/market", ["symbol", "last_updated"])
    return read_compacted(spark, f"{folder}/market").groupBy("symbol", F.to_date("last_updated").alias("day")).agg(
        F.count("*").alias("quotes"), F.countDistinct("response_id").alias("responses"), F.min("last_updated").alias("first_updated"),
        F.max("last_updated").alias("last_updated"), F.avg("price").alias("average_price"))
