"""Tables laid out on several columns at once, so that a filter on any of them skips most files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

#: Each column is cut into two to this number of ranges with about equally many rows.
BITS = 6
ROWS_PER_FILE = 1_000_000
TIMESTAMPS = "spark.sql.parquet.outputTimestampType"


def _number(df: DataFrame, column: str) -> Column:
    """A number that keeps the order of a column: for text, its first seven bytes. Nulls come first."""
    kind = df.schema[column].dataType
    if isinstance(kind, StringType):
        value = F.conv(F.rpad(F.substring(F.hex(column), 1, 14), 14, "0"), 16, 10).cast("double")
    elif isinstance(kind, TimestampType):
        value = F.unix_micros(column).cast("double")
    else:
        value = F.col(column).cast("double")
    return F.coalesce(value, F.lit(float("-inf")))


def _below(cuts: Column, value: Column) -> Column:
    return F.size(F.filter(cuts, lambda cut: cut < value))


def write_by_curve(df: DataFrame, path: str, columns: list[str], rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` in files of about ``rows_per_file`` rows, each holding a narrow range of every column.

    Rows are ordered along a Z-curve: the bits of their ranges in each column, taken
    in turn.  Reads ``df`` several times, so it should be a stored table.
    """
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    found = df.agg(F.count("*").alias("rows"), *[F.percentile_approx(_number(df, c), shares).alias(f"cuts_{i}") for i, c in enumerate(columns)]).first()
    place = F.lit(0).cast("bigint")
    for i, column in enumerate(columns):
        cuts = F.array(*[F.lit(c) for c in found[f"cuts_{i}"] or []]).cast("array<double>")
        own = _below(cuts, _number(df, column))
        for bit in range(BITS):
            place = place + F.shiftleft(F.shiftright(own, bit).bitwiseAND(F.lit(1)).cast("bigint"), bit * len(columns) + i)
    order = ["_place", *columns]
    files = max(1, -(-found.rows // rows_per_file))
    laid = df.withColumn("_place", place).repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_place")
    # Files carry no statistics for timestamps of Spark's older format, so readers could not skip by time.
    conf, kept = df.sparkSession.conf, df.sparkSession.conf.get(TIMESTAMPS)
    conf.set(TIMESTAMPS, "TIMESTAMP_MICROS")
    try:
        laid.write.parquet(path)
    finally:
        conf.set(TIMESTAMPS, kept)
