"""Corpus jobs over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillbook.llm import (
    chunk_dedup, decontamination, embedding_whitening, jaccard_join, katz_model, line_quality, near_duplicates as near, secret_scan, source_mixing,
    suffix_dedup, token_alignment, token_counts, warc, web_archive,
)
from tillbook.session import join_path, shared_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicate documents (word pairs, 80% overlap) for each document."""
    return near.near_duplicates(_table(spark, folder, "documents"), shingle=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling weight and draw of each document, for balanced sources, languages and topics."""
    return source_mixing.mix(_table(spark, folder, "documents")).drop("text")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of likely credentials, by document; the values themselves are hashed."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", "position", F.col("length").cast("int").alias("length"),
                        F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret")


def line_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for each document."""
    rated = line_quality.rate_documents(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", F.size("boilerplate").alias("n_boilerplate"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and list each page's record."""
    path = shared_work_dir(spark, "warc")
    web_archive.write_archive(_table(spark, folder, "pages"), path)
    records = spark.read.format("warc").load(path)

    def page(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")

    return records.select(
        page("record_id").alias("page_id"), F.coalesce(F.length("payload").cast("bigint"), "payload_length").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in 13-word windows of benchmark items."""
    found = decontamination.find_benchmark_items(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under the byte-level vocabulary in TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as lines:
        vocabulary = token_counts.read_vocabulary(lines)
    return token_counts.count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that an earlier document, or an earlier place, already has."""
    return chunk_dedup.repeated_passages(_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur twice."""
    left = suffix_dedup.remove_repeats(_table(spark, folder, "documents"))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a word-pair model of the others."""
    return katz_model.score_texts(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of each embedding on its table's principal components, with unit variance."""
    whitened = embedding_whitening.whiten(_table(spark, folder, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece tokenizer in TOKENIZER_DIR cut each document."""
    models = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            models.append(file.read())
    return token_alignment.align(_table(spark, folder, "documents"), *models)


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of documents that share at least 80% of their runs of five words."""
    return jaccard_join.overlapping_groups(_table(spark, folder, "documents"))
