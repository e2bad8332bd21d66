"""Mixing sources to target token counts by entropy balancing.

Of all document rates that bring each source to its target, the ones closest to
the corpus as it is, in token-weighted relative entropy, are exponential tilts:
``exp(lambda)`` with a multiplier for each constraint.  The multipliers minimise a
convex dual, found by Newton's method on sums that Spark gathers from all
documents.  Rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtick.llm.storage import new_folder, settle

#: Each source takes at most so many times its own size.
MOST_COPIES = 3
NEWTON_STEPS = 60
#: Documents that are rounded together, and the ways tried for them. Multiples of the golden ratio spread evenly.
GROUP = 1000
SPREADS = 64
GOLDEN = 0.6180339887498949

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text, parted by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, weight: str, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target``: all sources' ``source_size`` shared out by weight, none above ``most`` times its own.

    What a capped source leaves goes to the others by weight.  That fills all
    sources to one common level of tokens per weight, except those that stop at
    their cap.  Going up by the level at which each source stops, the common level
    is the highest that the remaining tokens would give.  ``sources`` has a row for
    each source.
    """
    cap, w = most * F.col("source_size"), F.col(weight)
    up = Window.orderBy(cap / w, "source")
    below = up.rowsBetween(Window.unboundedPreceding, -1)
    rest = up.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(below), F.lit(0))) / F.sum(w).over(rest)
    return sources.withColumn("_level", level).withColumn(
        "target", F.least(cap, w * F.max("_level").over(everything)).cast("double")).drop("_level")


def tilt(size: Column, target: Column) -> Column:
    """The multiplier that minimises ``size * exp(x) - target * x``, by Newton's method from 0."""
    step = lambda x, _: x - F.least(F.lit(1.0), F.greatest(F.lit(-1.0), 1 - target / size * F.exp(-x)))
    return F.when((size > 0) & (target > 0), F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step))


def document_copies(df: DataFrame, targets: DataFrame, key: str, source: str, size: str) -> DataFrame:
    """Copies of each document: ``key, source, size, rows, source_size, target, copies``.

    ``targets`` has ``source, source_size, target``.  Rows equal in key, source
    and size are one row here, counted in ``rows``, and get equal copies.  The
    fraction of a rate becomes one more copy for that share of the documents,
    spread evenly over a group in order of size.  Of several such spreads, the one
    that brings the group closest to its target is taken.  Equal input gives equal
    copies.
    """
    folder = new_folder(df.sparkSession, "mix")
    rows = df.groupBy(F.col(key).alias("id"), F.col(source).alias("source"), F.col(size).alias("size")).agg(F.count("*").alias("rows"))
    rates = targets.withColumn("rate", F.coalesce(F.exp(tilt(F.col("source_size"), F.col("target"))), F.lit(0.0)))
    # A rate within rounding of a whole number is that number.
    rates = rates.withColumn("rate", F.when(F.abs(F.col("rate") - F.round("rate")) < 1e-9, F.round("rate")).otherwise(F.col("rate")))
    rates = rates.withColumnRenamed("source", "_source")
    rows = rows.join(rates, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.greatest(F.lit(1), F.ceil(F.col("documents") / GROUP))))
    place = F.row_number().over(Window.partitionBy("source", "part").orderBy(F.desc("size"), "id")) - 1
    rows = settle(rows.withColumn("place", place).withColumn("more", F.col("rate") - F.floor("rate")), f"{folder}/rows")

    def extra(step: Column) -> Column:
        return (F.pmod((F.col("place") + 0.5) * step, F.lit(1.0)) < F.col("more")).cast("long")

    tokens, steps = F.col("size") * F.col("rows"), [F.lit((i + 1) * GOLDEN % 1) for i in range(SPREADS)]
    misses = rows.groupBy(F.col("source").alias("_source"), F.col("part").alias("_part")).agg(
        *[F.abs(F.sum(tokens * (extra(s) - F.col("more")))).alias(f"miss_{i}") for i, s in enumerate(steps)])
    best = F.array_min(F.array(*[F.struct(F.col(f"miss_{i}").alias("miss"), s.alias("step")) for i, s in enumerate(steps)]))["step"]
    rows = rows.join(misses.select("_source", "_part", best.alias("step")),
                     F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
    return rows.select("id", "source", "size", "rows", "source_size", "target",
                       (F.floor("rate") + extra(F.col("step"))).cast("long").alias("copies"))


def source_weights(sizes: DataFrame, source: str, size: str, weights: tuple[float, ...]) -> DataFrame:
    """``source, source_size, documents, weight``: the weights in turn, by code point of the source, null last."""
    sources = sizes.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"), F.count("*").alias("documents"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    return sources.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn])


def mixed_documents(df: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                    weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """How many words the mix takes of each document: ``key, size, source_size, target, taken, copies``.

    Size is the number of words.  A null source is a source of its own, and a null
    or empty text has size zero; sources without words take nothing.  Rows equal
    in key, source and size get equal copies.  Other columns are ignored.
    """
    folder = new_folder(df.sparkSession, "sizes")
    sizes = settle(df.select(F.col(key).alias("id"), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size")),
                   f"{folder}/sizes")
    targets = settle(capped_targets(source_weights(sizes, "source", "size", weights), "weight"), f"{folder}/targets")
    mixed = document_copies(sizes, targets, "id", "source", "size")
    mixed = mixed.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
    return mixed.select(F.col("id").alias(key), "source", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def repeat_documents(df: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                     weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """The mix itself: each row of ``df`` as often as it is taken, with the columns of ``df``."""
    copies = mixed_documents(df, key, source, text, weights).select(
        F.struct(F.col(key), F.col("source"), F.col("size")).alias("mixed"), "copies").distinct()
    own = F.struct(F.col(key), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"))
    rows = df.select(F.struct("*").alias("row"), own.alias("own")).join(copies, F.col("own").eqNullSafe(F.col("mixed"))).where("copies > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("row.*")
