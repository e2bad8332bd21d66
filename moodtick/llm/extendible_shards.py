"""Shards of bounded size by extendible hashing.

Keys are hashed to bits, and a shard is a prefix of them.  A shard beyond the
byte limit splits on its next bit, and only that one, so the directory stays as
deep as the data need at each place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.llm.storage import new_folder, settle

LIMIT_BYTES = 16 << 20
#: Levels examined at once behind the ones that an even spread would need.
STEP = 4
BITS = 128


def assign_shards(df: DataFrame, key: str = "doc_id", text: str = "text", limit_bytes: int = LIMIT_BYTES) -> DataFrame:
    """``df`` with ``shard``, a string of hash bits, and ``shard_bytes``, the text bytes in it.

    No shard is above ``limit_bytes``, except that equal rows stay together and a
    single text may be larger than the limit; such a shard holds nothing else.
    The first 64 bits come from the key alone, so a key's rows lie in the shards
    whose names begin with its bits or whose names its bits begin with; further
    bits also take in the text, which splits a key with very many rows.

    A null key is a key like any other, a null text has no bytes.  If all fits
    one shard, its name is empty.  Columns with these names are replaced.
    """
    folder = new_folder(df.sparkSession, "shards")
    bits = lambda *columns: F.lpad(F.bin(F.xxhash64(*columns)), 64, "0")
    name = F.concat(bits(F.col(key)), bits(F.col(key), F.col(text), F.lit(1)))
    size = F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)).cast("long")
    # Rows equal in all bits are one entry from here on.
    left = settle(df.select(name.alias("bits"), size.alias("bytes")).groupBy("bits").agg(F.sum("bytes").alias("bytes")), f"{folder}/sizes")
    total = left.agg(F.sum("bytes")).first()[0] or 0
    depth, step, found = 0, STEP + (total // limit_bytes).bit_length(), []
    while True:
        last = min(depth + step, BITS)
        prefixes = left.groupBy(F.substring("bits", 1, last).alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), F.min("bits").alias("low"), F.max("bits").alias("high"))
        levels = prefixes.select("*", F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("depth"))
        buckets = levels.groupBy(F.expr("substring(prefix, 1, depth)").alias("shard"), "depth").agg(
            F.sum("bytes").alias("shard_bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
        fit = buckets.where((F.col("shard_bytes") <= limit_bytes) | (F.col("low") == F.col("high")))
        # The shard of a prefix is the shortest one that fits.
        own = levels.select("prefix", F.expr("substring(prefix, 1, depth)").alias("shard"), "depth").join(fit, ["shard", "depth"])
        own = own.groupBy("prefix").agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("own")).select("prefix", "own.*")
        own = settle(own, f"{folder}/{last}-prefixes")
        cut = F.substring("bits", 1, last)
        found.append((last, own))
        left = settle(left.join(own, cut == own.prefix, "left_anti"), f"{folder}/{last}-left")
        if last == BITS or left.isEmpty():
            break
        depth, step = last, 2 * STEP
    # The directory has a few entries for each shard, so that texts mostly stay where they are for this join.
    kept = df.drop("shard", "shard_bytes")
    rows = kept.select(F.struct("*").alias("_row"), name.alias("_bits"), F.lit(None).cast("struct<shard:string,shard_bytes:long>").alias("_own"))
    for last, own in found:
        entries = own.select(F.col("prefix").alias("_prefix"), F.struct("shard", "shard_bytes").alias("_found"))
        rows = rows.join(entries, F.substring("_bits", 1, last) == F.col("_prefix"), "left")
        rows = rows.withColumn("_own", F.coalesce("_own", "_found")).drop("_prefix", "_found")
    return rows.select("_row.*", "_own.shard", "_own.shard_bytes")


def write_shards(df: DataFrame, folder: str, key: str = "doc_id", text: str = "text", limit_bytes: int = LIMIT_BYTES) -> DataFrame:
    """Write the rows of ``df`` with a folder ``shard=<bits>`` for each shard, and return them as read back.

    Each shard is written by one task, as its size is bounded.
    """
    shards = assign_shards(df, key, text, limit_bytes).withColumn("shard", F.concat(F.lit("b"), "shard"))
    shards.repartition("shard").write.partitionBy("shard").parquet(folder)
    schema = shards.select(*[c for c in shards.columns if c != "shard"], "shard").schema
    return df.sparkSession.read.schema(schema).parquet(folder).withColumn("shard", F.expr("substring(shard, 2)"))
