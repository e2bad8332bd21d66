"""The landing lake: hourly files per run, and incremental copies out of it.

Runs land under ``<root>/year=Y/month=M/day=D/hour=H/`` (no zero padding),
one folder per run hour.  Writes overwrite only the run folders they touch,
so landing a run again replaces it instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.sql.utils import AnalysisException

from moodtick.operators.rows import descending_long, first_by

RUN_PARTS = ("year", "month", "day", "hour")

# CSV dialect of the lake: a header line, RFC 4180 quoting (a quote inside a
# field is doubled), no trimming of outer spaces, microsecond timestamps in
# UTC, and NULL written as \N so that an empty string stays distinct.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "nullValue": "\\N",
}


def run_parts(ts: Column | str) -> list[Column]:
    """year, month, day and hour of a run timestamp, the lake's folder keys."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return [F.year(t).alias("year"), F.month(t).alias("month"), F.dayofmonth(t).alias("day"),
            F.hour(t).alias("hour")]


def run_folder(root: str, run_hour) -> str:
    """The folder of one run hour under a landing root."""
    return (f"{root.rstrip('/')}/year={run_hour.year}/month={run_hour.month}/day={run_hour.day}"
            f"/hour={run_hour.hour}")


def _by_run(df: DataFrame, run_ts: Column | str, shares: int = 1) -> DataFrame:
    """Rows with their folder keys, each run in one task.

    Opening a run's file takes longer than writing its rows.  The number of tasks is
    named, since adaptive execution would join small runs until one task opens all files.
    There are as many as a shuffle has for each of ``shares``.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * shares
    return df.select("*", *run_parts(run_ts)).repartition(tasks, *RUN_PARTS)


def _map_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    r"""Replace ``pattern`` in text columns; only texts that begin with a backslash are searched."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*(
        F.when(F.startswith(c, F.lit("\\")), F.regexp_replace(c, pattern, replacement)).otherwise(c).alias(name)
        if name in texts else c for name in df.columns for c in [F.col(f"`{name}`")]))


def _guard_null_marks(df: DataFrame) -> DataFrame:
    r"""Give texts like ``\N`` one more backslash, so that they are not read as NULL."""
    return _map_texts(df, r"^(\\+N)$", r"\\$1")


def _restore_null_marks(df: DataFrame) -> DataFrame:
    """Undo ``_guard_null_marks``."""
    return _map_texts(df, r"^\\(\\+N)$", "$1")


def write_hourly_csv(df: DataFrame, root: str, run_ts: Column | str, shares: int = 1) -> None:
    r"""Land rows as CSV with a header, one folder per run hour of ``run_ts``. A text ``\N`` is written as ``\\N``.

    Rows that later steps take in several ``shares`` are written by that many times the tasks, so that none holds more.
    """
    out = _by_run(_guard_null_marks(df), run_ts, shares)
    (out.write.mode("overwrite").partitionBy(*RUN_PARTS).options(**CSV_OPTIONS)
     .option("partitionOverwriteMode", "dynamic").csv(root))


def write_hourly_json(df: DataFrame, root: str, run_ts: Column | str) -> None:
    """Land rows as JSON lines, one folder per run hour of ``run_ts``."""
    out = _by_run(df, run_ts)
    (out.write.mode("overwrite").partitionBy(*RUN_PARTS).option("partitionOverwriteMode", "dynamic")
     .option("timestampFormat", CSV_OPTIONS["timestampFormat"]).json(root))


def read_hourly_csv(spark: SparkSession, root: str | list[str], schema: StructType) -> DataFrame:
    """Read landed CSV back with a fixed schema; a malformed line fails the read."""
    return _restore_null_marks(spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
                               .option("mode", "FAILFAST").csv(root))


def read_staged_csv(spark: SparkSession, paths: list[str] | str, schema: StructType) -> DataFrame:
    """Read CSV files binding columns by header name, then cast to ``schema``.

    Every column is read as text under its header name and selected by name,
    so files whose columns come in another order still land in the right
    columns.  Fields equal to ``\\N`` are NULL; quoted empty fields stay empty.
    """
    raw = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
           .option("inferSchema", "false").csv(paths))
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        cols.append((c if isinstance(field.dataType, StringType) else c.cast(field.dataType)).alias(field.name))
    return _restore_null_marks(raw.select(*cols, F.col("_metadata.file_path").alias("source_file")))


def list_files(spark: SparkSession, paths: str | list[str], suffix: str) -> DataFrame:
    """``path, folder, mark`` of every file below ``paths`` with this ending; the mark changes with the file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{suffix}")
    try:
        listing = files.load(paths)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string, folder string, mark bigint")
    return listing.select("path", F.regexp_extract("path", "^(.*)/", 1).alias("folder"),
                          F.xxhash64("modificationTime", "length").alias("mark"))


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A parquet table, or None when nothing was written yet. Other faults are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A folder without rows has no files to take a schema from.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A parquet table, or an empty frame of ``schema`` when nothing was written yet."""
    found = read_table_or_none(spark, path)
    return spark.createDataFrame([], schema) if found is None else found


MANIFEST_SCHEMA = "path string, folder string, mark bigint, copied boolean, copy bigint"


def copy_into(spark: SparkSession, landed: str | list[str], target: str, schema: StructType, columns: list[str] | None = None,
              suffix: str = ".csv") -> int:
    """Append landed files that were not copied before to the ``target`` table; returns how many.

    ``landed`` is a folder or a list of folders or files.  Columns bind by header
    name; only ``columns`` are filled if given, and the others stay null.  A copy
    writes its rows first and then one manifest file that names its files.  Rows
    count only through the manifest, so a stop midway adds none.  When a run lands
    again under other file names, the rows of the files it replaced go.
    """
    before, listed = _manifest(spark, target), list_files(spark, landed, suffix)
    fresh = listed.join(before, ["path", "mark"], "left_anti").collect()  # Spark reads files by their names
    if not fresh:
        return 0
    number = (before.agg(F.max("copy")).first()[0] or 0) + 1
    wanted = columns or schema.fieldNames()
    rows = read_staged_csv(spark, [r.path for r in fresh], StructType([schema[c] for c in wanted]))
    rows = rows.select(*[F.col(f.name) if f.name in wanted else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields],
                       "source_file", F.lit(number).cast("bigint").alias("copy"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("copy").parquet(target)
    folders = sorted({r.folder for r in fresh})
    there = list_files(spark, folders, suffix).select("path")
    gone = before.join(F.broadcast(spark.createDataFrame([(f,) for f in folders], "folder string")), "folder", "left_semi").join(
        there, "path", "left_anti").select("path", "folder", "mark", F.lit(False).alias("copied"))
    copied = spark.createDataFrame([(r.path, r.folder, r.mark, True) for r in fresh], "path string, folder string, mark bigint, copied boolean")
    copied.union(gone).withColumn("copy", F.lit(number).cast("bigint")).coalesce(1).write.mode("append").parquet(f"{target}/_manifest")
    return len(fresh)


def _manifest(spark: SparkSession, target: str) -> DataFrame:
    """The files whose rows count, each with the copy that brought it."""
    log = read_table_or_empty(spark, f"{target}/_manifest", MANIFEST_SCHEMA)
    return first_by(log, "path", [descending_long("copy")]).where("copied")


def copied_rows(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Rows of a table filled by ``copy_into``."""
    rows = read_table_or_empty(spark, target, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
                               + ", source_file string, copy bigint")
    # File names in a row come encoded as a URI, in the manifest they may not; their last parts are unique and plain.
    files = _manifest(spark, target).select(F.substring_index("path", "/", -1).alias("file"), "copy")
    return rows.withColumn("file", F.substring_index("source_file", "/", -1)).join(files, ["file", "copy"], "left_semi").select(
        *schema.fieldNames())
