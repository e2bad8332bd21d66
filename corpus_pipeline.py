"""Prepares the ``documents`` table for training a language model, stage by stage.

Rejects poor documents, removes repeated passages, keeps one of each group of
near-duplicates, mixes sources to their target weights and packs what is left
into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtick.llm import entropy_balancing, likelihood_rules, line_winnowing, packing, simhash
from moodtick.llm.storage import new_folder, settle
from moodtick.llm.tokens import default_tokenizer
from moodtick.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; good ones among ``labels`` are the trusted text."""
    ratios = likelihood_rules.log_ratios(docs, read_table(spark, sf_dir, "labels").where("quality = 1"))
    return likelihood_rules.keep_good_documents(docs, ratios)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier place has."""
    return line_winnowing.drop_repeated_lines(docs).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with SimHash fingerprints at most 3 bits apart."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return entropy_balancing.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of full training sequences, with their token ids."""
    return packing.pack_texts(docs, default_tokenizer(), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the whole ``documents`` table. Each stage is written before the next one reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = settle(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
