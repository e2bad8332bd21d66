"""Jobs of ``(spark, root)`` that apply the corpus operators to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.llm import (entropy_balancing, extendible_shards, likelihood_rules, line_winnowing, ngram_scores, packing, prefix_tokens, simhash,
                          subspace_join, token_index, weak_labels)
from moodtick.llm.storage import new_folder
from moodtick.llm.tokens import default_tokenizer
from moodtick.sources.tables import read_table


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: a row for each piece."""
    return packing.pack_texts(read_table(spark, root, "documents"), default_tokenizer())


def index_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents written to indexed files and read back by key."""
    folder = new_folder(spark, "tokens")
    catalogue = token_index.write_token_files(read_table(spark, root, "documents"), folder, default_tokenizer())
    return token_index.read_documents(catalogue, folder)


def group_near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of each document: 3-word shingles, fingerprints at most 3 bits apart."""
    return simhash.near_duplicate_groups(read_table(spark, root, "documents"))


def group_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of each embedding, by a cosine of 0.95 or more."""
    return subspace_join.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without passages of 50 words or more that an earlier place has."""
    documents = read_table(spark, root, "documents")
    return line_winnowing.drop_repeated_lines(documents).select("doc_id", "lines_removed", "text")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of each document so that sources share the mix by weights 5, 2 and 1 in turn."""
    return entropy_balancing.mixed_documents(read_table(spark, root, "documents")).drop("source")


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it; labels name the trusted documents."""
    documents, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    ratios = likelihood_rules.log_ratios(documents, labels.where("quality = 1"))
    return likelihood_rules.quality_verdicts(documents, ratios)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document by a model of six documents in seven; the rest are held out."""
    scored = ngram_scores.score_texts(read_table(spark, root, "documents"), "crc32(cast(doc_id as string)) % 7 != 2")
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of each document, and the text read back from them, as digests."""
    coded = prefix_tokens.encode_texts(read_table(spark, root, "documents"), prefix_tokens.default_model(), decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is good, by a scorer trained on weak labels, and whether it is kept."""
    return weak_labels.judge_quality(read_table(spark, root, "documents"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents written in shards of at most 16 MB of text: each document's shard and the shard's size."""
    documents = read_table(spark, root, "documents")
    shards = extendible_shards.write_shards(documents, new_folder(spark, "sharded"))
    return shards.select("doc_id", "shard", "shard_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
