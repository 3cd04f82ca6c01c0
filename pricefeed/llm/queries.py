"""Corpus jobs over a folder of tables, each as ``f(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.llm import (
    exact_dedup,
    fill_in_middle,
    jaccard_join,
    language_id,
    language_model,
    mixing,
    packing,
    quality_rules,
    sentence_pieces,
    sharding,
    substring_dedup,
    token_alignment,
    toxicity,
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which one of each group stays."""
    marked = exact_dedup.mark_copies(documents(spark, folder))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 24 shards of near-equal bytes."""
    places = sharding.assign_shards(documents(spark, folder), 24)
    return places.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of the sources by weights 5, 2, 1 at 150% of all words."""
    mixed = mixing.mix_sources(documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without passages of 20 words or more that occur earlier in the corpus."""
    docs = documents(spark, folder).select("doc_id", "text")
    kept = substring_dedup.remove_repeats(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of each document's text, and whether it passes the quality rules."""
    return quality_rules.judge(documents(spark, folder)).drop("boilerplate_lines")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles, directly or over others."""
    return jaccard_join.similar_sets(documents(spark, folder), width=3, percent=90)


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 words."""
    return packing.pack_sequences(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document's text is, learned from the labelled ones."""
    return toxicity.score_toxicity(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def language_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity under a model of the documents labelled good, and whether it is kept."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return language_model.classify(documents(spark, folder), labels.where("quality = 1"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, from its text, its declared language and its source."""
    return language_id.identify(documents(spark, folder))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page's language, from its text, the language its markup declares and its address."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        "page_id",
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ").alias("text"),
        F.regexp_extract("html", r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z]+)""", 1).alias("lang"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
    )
    return language_id.identify(pages, key="page_id", host="host", suffix="suffix")


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def middles_to_fill_in(spark: SparkSession, folder: str) -> DataFrame:
    """Each document rearranged for filling in a middle of whole lines, and digests of the result and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(documents(spark, folder).select("doc_id", "text"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256")
    )


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of sentencepiece ids, and digests of the ids and of the text decoded from them."""
    model = vocabulary("piece_bpe_32k.model")
    encoded = sentence_pieces.encode(documents(spark, folder).select("doc_id", "text"), model).drop("text")
    return sentence_pieces.decode(encoded, model).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens under two vocabularies line up, and how common its links are in the corpus."""
    docs = documents(spark, folder).select("doc_id", "text")
    aligned = token_alignment.align(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = token_alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("text", "groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
