"""Quality rules: simple text statistics and a log-likelihood ratio against trusted text.

Words and word pairs are hashed into buckets.  One multinomial over the buckets
describes the whole corpus, another one the documents known to be good.  A
document's score is the mean log ratio of the two over its words and pairs, and
a fixed threshold decides.  Everything runs as SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
#: Added to each bucket's count.
SMOOTHING = 1.0
#: Trusted documents that are counted as such, unless told otherwise.
TRUSTED_DOCUMENTS = 50_000
#: Mean log ratio, in natural logarithms, below which a document is rejected.
THRESHOLD = -0.25
FEWEST_WORDS = 10
REPEATED_PERCENT = 20
WINDOW = 5
SYMBOL = r"[#*$%&|<>]"
WHITE = r"[\x20\x09-\x0D]+"
IN_WORD = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def _buckets(hashes: str) -> Column:
    """Buckets of all words and word pairs, from the words' hashes."""
    pairs = F.transform(F.sequence(F.lit(0), F.size(hashes) - 2), lambda i: F.xxhash64(F.col(hashes)[i], F.col(hashes)[i + 1]))
    both = F.when(F.size(hashes) > 1, F.concat(F.col(hashes), pairs)).otherwise(F.col(hashes))
    return F.transform(both, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def _hashed(df: DataFrame, text: str) -> DataFrame:
    df = df.withColumn("_words", words(F.col(text).cast("string")))
    return df.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))


def log_ratios(df: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
               most_trusted: int = TRUSTED_DOCUMENTS) -> list[float]:
    """Log ratio of trusted to corpus probability for each bucket.

    Corpus counts cover every document.  Trusted counts cover ``most_trusted``
    documents at most, those whose keys have the least hashes, as their keys are
    broadcast.  What comes back is one number a bucket, whatever the size of the
    corpus.  Without trusted documents all are zero.
    """
    ids = trusted.select(F.col(key).alias("_trusted")).where("_trusted is not null").distinct()
    ids = ids.orderBy(F.xxhash64("_trusted"), "_trusted").limit(most_trusted)
    rows = _hashed(df.select(F.col(key).alias("_key"), F.col(text)), text).select("_key", _buckets("_hashes").alias("_buckets"))
    rows = rows.join(F.broadcast(ids), F.col("_key") == F.col("_trusted"), "left")
    # Outer, as Spark would otherwise filter by the buckets' number first, and compute them several times over for that.
    rows = rows.select(F.col("_trusted").isNotNull().cast("long").alias("good"), F.explode_outer("_buckets").alias("bucket"))
    counts = rows.where("bucket is not null").groupBy("bucket").agg(F.count("*").alias("n"), F.sum("good").alias("good")).collect()
    everything, good = sum(r.n for r in counts), sum(r.good for r in counts)
    ratios = [math.log((everything + BUCKETS * SMOOTHING) / (good + BUCKETS * SMOOTHING)) if good else 0.0] * BUCKETS
    for r in counts:
        if good:
            ratios[r.bucket] += math.log((r.good + SMOOTHING) / (r.n + SMOOTHING))
    return ratios


def _repeated_words() -> Column:
    """Words that lie in windows found twice or more in the text, from ``_windows``, the hashes of all windows."""
    return F.when(F.size("_sorted") > 0, F.aggregate(
        "_sorted", F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda seen, at: F.struct((seen.words + F.least(F.lit(WINDOW), at - seen.last)).alias("words"), at.alias("last")),
        lambda seen: seen.words)).otherwise(0).cast("long")


def _judged(df: DataFrame, ratios: list[float], text: str) -> DataFrame:
    """Each row of ``df`` as a struct ``_row``, with its statistics, score and verdict."""
    text_ = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = _hashed(df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"), text_.alias("_text")), "_text")
    windows = F.transform(F.sequence(F.lit(0), F.size("_hashes") - WINDOW),
                          lambda i: F.xxhash64(*[F.col("_hashes")[i + k] for k in range(WINDOW)]))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(IN_WORD))
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    total = F.aggregate(_buckets("_hashes"), F.lit(0.0), lambda sum_, bucket: sum_ + F.get(table, bucket))
    rows = rows.select(
        "_row", F.size("_hashes").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        lines.alias("_lines"), F.when(F.size("_hashes") >= WINDOW, windows).alias("_windows"),
        (total / F.greatest(F.lit(1), 2 * F.size("_hashes") - 1)).alias("score"))
    rows = rows.withColumn("_repeats", F.size("_windows") > F.size(F.array_distinct("_windows")))
    # Only texts that repeat a window have theirs sorted: equal hashes become neighbours.
    pairs = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("_pairs", F.when(F.col("_repeats"), pairs))
    alike = F.filter("_pairs", lambda p, j: (F.get("_pairs", j - 1).h == p.h) | (F.get("_pairs", j + 1).h == p.h))
    rows = rows.withColumn("_sorted", F.array_sort(F.transform(alike, lambda p: p.i)))
    rows = rows.withColumn("n_repeat_words", _repeated_words())
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return rows.select(
        "_row", "n_words", "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("score") >= THRESHOLD)).alias("kept"), "score")


def quality_verdicts(df: DataFrame, ratios: list[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics, score and verdict of each document.

    Returns ``key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, score``.  ``base_failed`` marks documents with fewer than
    ten words, or with over a fifth of their words in repeated five-word windows.
    A null text counts as empty.  Null and repeated keys each keep their row.
    """
    judged = _judged(df.select(key, text), ratios, text)
    return judged.select(F.col("_row")[key].alias(key), *judged.columns[1:])


def keep_good_documents(df: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """The rows of ``df`` that the rules keep, as they are."""
    # Spark moves a filter below the columns it tests, and would compute them anew for each mention there.
    # It does not move one that tests a row number.
    judged = _judged(df, ratios, text).withColumn("_number", F.monotonically_increasing_id())
    return judged.where(F.col("kept") & (F.col("_number") >= 0)).select("_row.*")
