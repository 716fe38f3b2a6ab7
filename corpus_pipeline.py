"""A corpus for training a language model: cleaned, deduplicated, mixed and tokenized.

STAGES lists the steps in order. Each takes (spark, docs, folder) and returns what it keeps, with the
columns of documents; the last adds token ids. run() writes each step's rows as Parquet and reads them
again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.llm import byte_bpe, simhash_dedup, source_mix, suffix_dedup, toxicity
from cardlens.llm.tables import read_documents, short_batches, written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold, by a model of the labelled ones among them."""
    short_batches(spark)
    model = toxicity.fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.score(model) < toxicity.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    short_batches(spark)
    return simhash_dedup.drop_near_duplicates(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the long strings that occur more than once."""
    short_batches(spark)
    return suffix_dedup.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, each as often as the mix takes it."""
    return source_mix.mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids."""
    short_batches(spark)
    return byte_bpe.encode(docs, byte_bpe.default_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_strings", cut_repeated_strings),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokenized corpus of a folder's documents."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
