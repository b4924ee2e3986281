"""Prepare the documents of a folder for training, in five stages.

Each stage works on what its predecessor kept, written as Parquet in between:
quality rules, near-duplicates, benchmark contamination, secrets, and the mix of
sources.  ``run(spark, folder)`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillbook.llm import decontamination, line_quality, near_duplicates, secret_scan, source_mixing
from tillbook.llm.storage import stored
from tillbook.session import join_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the rules, and boilerplate lines from the rest."""
    return line_quality.clean_documents(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Different texts under one id, or without an id, are documents of their own.
    """
    keyed = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    kept = near_duplicates.near_duplicates(keyed, doc_id="_row").where("kept").select(F.col("doc_id").alias("_row")).distinct()
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def benchmark_contamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    items = spark.read.parquet(join_path(sf_dir, "benchmark.parquet"))
    found = decontamination.find_benchmark_items(docs, items)
    return found.where(~decontamination.contaminated()).select(*docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Hide credentials in the texts."""
    return secret_scan.redact(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their share."""
    return source_mixing.mix(docs).where("sampled").drop("sampled")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicate_groups),
    ("benchmark contamination", benchmark_contamination),
    ("secrets", secrets),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of the folder after all stages."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
