"""Turn raw documents into packed training batches.

``STAGES`` are applied in order; each result is written below
``spark.checkpoint.dir`` and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm import exact_dedup, mixing, ngram_join, packing, quality
from regiostat.llm.storage import stored
from regiostat.llm.words import word_count
from regiostat.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from the labels, doesn't reject."""
    return quality.keep_good_texts(docs, read_table(spark, sf_dir, "labels"))


def different_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_equal_texts(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group that shares 80 percent of its five-word shingles."""
    return ngram_join.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a mix of the sources takes, whole and as often as it takes them."""
    return mixing.take_mix(docs, mixing.cycled_weights(docs), whole_texts=True)


def packed_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their batches of similar length."""
    return packing.packed(docs, word_count(F.col("text")))


STAGES = [
    ("quality", good_texts),
    ("exact copies", different_texts),
    ("near copies", no_near_copies),
    ("mix", mixed_sources),
    ("packing", packed_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
