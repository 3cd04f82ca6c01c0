"""From raw documents to training sequences, in stages that each write a table.

``run`` applies the stages of ``STAGES`` to a folder's documents.  Each stage
takes (spark, documents, folder) and returns a DataFrame, which is written as
Parquet and read again as the documents of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricefeed.llm import exact_dedup, jaccard_join, language_id, mixing, packing
from pricefeed.llm.storage import stored


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language_id.drop_unidentified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return jaccard_join.drop_similar(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into sequences of 2048 words, never two copies in one."""
    return packing.pack_sequences(docs)


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_copies),
    ("similar documents", drop_similar),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequences of the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
