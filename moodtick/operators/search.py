"""An inverted index over texts, laid out so that a lookup reads few files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A term: a letter or decimal digit, then letters, decimal digits and combining marks.
TERM = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"
#: Folders that terms are dealt to by their hash.
PARTS = 64


def _part(term: str) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(PARTS)).cast("int")


def term_counts(documents: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``term, keys, document_terms, occurrences``: a row for each term and document that holds it.

    Each document is one row, so its terms are counted in that row: no task has to hold
    the terms of many documents at once.  Meant for short texts such as tweets and titles,
    as every different term of a text is looked for in all of its terms.
    """
    found = documents.select(*keys, F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)).alias("terms"))
    held = found.select(*keys, "terms", F.explode(F.array_distinct("terms")).alias("term"))
    others = F.size(F.array_remove("terms", F.col("term")))
    return held.select("term", *keys, F.size("terms").cast("bigint").alias("document_terms"),
                       (F.size("terms") - others).cast("bigint").alias("occurrences"))


def term_postings(documents: DataFrame, keys: list[str], text: str, *more: DataFrame) -> DataFrame:
    """``term, keys, occurrences, document_terms, documents``: a row for each term and document that holds it.

    ``more`` tables of other documents go into the same index; none may hold a document of another.
    """
    counts = reduce(DataFrame.union, [term_counts(d, keys, text) for d in (documents, *more)])
    # Counts are combined before their shuffle; adaptive execution splits the postings of a very common term.
    # There are far fewer terms than postings, so a task hashes its terms rather than sort its postings.
    holding = counts.groupBy("term").agg(F.count("*").alias("documents"))
    return counts.join(holding.hint("shuffle_hash"), "term").select("term", *keys, "occurrences", "document_terms", "documents")


def write_index(postings: DataFrame, path: str) -> None:
    """Store postings by term: a folder for each part of the terms, sorted, so that row groups hold few terms each."""
    rows = postings.withColumn("part", _part("term"))
    rows.repartitionByRange("part", "term", *postings.columns[1:-3]).sortWithinPartitions("part", "term").write.partitionBy("part").parquet(path)


def look_up(spark: SparkSession, path: str, *terms: str) -> DataFrame:
    """Postings of some terms, in any letter case. Reads only the folders, and in them the row groups, that can hold one."""
    wanted = [t.lower() for t in terms]
    parts = [r[0] for r in spark.createDataFrame([(t,) for t in wanted], "term string").select(_part("term")).collect()]
    return spark.read.parquet(path).where(F.col("part").isin(parts) & F.col("term").isin(wanted)).drop("part")
