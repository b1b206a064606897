"""Corpus queries: each applies one operator to whole tables of a folder and returns its digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoupling.llm import (
    decontamination,
    id_files,
    license_scan,
    main_text,
    near_copies,
    packing,
    quality_classifier,
    quality_rules,
    repeated_text,
    token_alignment,
    token_counts,
    url_filter,
    whitening,
)
from decoupling.llm.scratch import written


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many training tokens does each line of each document take? Adds up to the documents' own counts."""
    return token_counts.section_token_counts(_table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """What do the written id files hold? Per document its place in the id stream, its length and a checksum."""
    stored = id_files.stored_ids(_table(spark, folder, "documents"))
    digest = stored.select("part", "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    placed = id_files.with_starts(written(digest, "id-digests"))
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each piece of each document lie in the packed training sequences?"""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, of how many items, and how much of each document is that?"""
    found = decontamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Which passages repeat an earlier document's, and where do they stand?"""
    return repeated_text.repeated_passages(_table(spark, folder, "documents")).drop("text_key")


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near-copies of each other? Each with its fingerprint and its group's smallest id."""
    groups = near_copies.near_copy_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents do the quality rules keep, once it is known how far each rule can be trusted?"""
    judged = quality_rules.judged_documents(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *measures, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "quality")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents carry license phrases or notices, and where do the phrases stand?"""
    found = license_scan.license_labels(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages does the crawl allow, by rule or by how their address is spelled?"""
    return url_filter.judged_urls(_table(spark, folder, "pages")).select("page_id", "host", "path", "rule", "verdict", "p_block")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on, by their text and by their site?"""
    return quality_classifier.judged_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each embedding lie along the corpus' principal components, all scaled to unit variance?"""
    return whitening.whitened_vectors(_table(spark, folder, "embeddings"))


def aligned_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How do two tokenizers' tokens match in each document, and how usual are the matches in the corpus?"""
    return token_alignment.aligned_documents(_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What does the article of each crawled page say, without everything around it?"""
    return main_text.extracted_pages(_table(spark, folder, "pages"))
