"""Runs of the operators over whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lotscope.llm import (
    bpe,
    decontamination,
    exact_dedup,
    license_scan,
    near_dedup,
    pitman_yor,
    quality_rules,
    secret_scan,
    source_mixing,
    token_alignment,
    token_files,
    toxicity,
)
from lotscope.sources.tables import table_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_dedup.near_duplicate_groups(documents(spark, root), width=4, percent=80)


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Sampling rates that balance sources, languages and topics."""
    return source_mixing.sampling_rates(documents(spark, root))


def packed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents as bit-packed token files, read back and summed up."""
    return token_files.token_file_digests(documents(spark, root), tokenizer_file("word_bpe_49k.json"), end_id=2)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out third."""
    return toxicity.toxicity_report(documents(spark, root), spark.read.parquet(table_path(root, "labels")))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a hierarchical Pitman-Yor model."""
    return pitman_yor.language_model_report(documents(spark, root))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts, places and a digest."""
    return secret_scan.secret_summary(documents(spark, root))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text but for white space."""
    return exact_dedup.duplicate_groups(documents(spark, root))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License and rights notices in every document."""
    return license_scan.license_summary(documents(spark, root))


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics, perplexity and verdict of every document."""
    return quality_rules.quality_verdicts(documents(spark, root))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.encoded_digests(documents(spark, root), tokenizer_file("byte_bpe_50k.json"))


def token_alignment_digests(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies cover every document together."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(documents(spark, root), *files, digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Passages of benchmark questions and answers in every document."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    return decontamination.contamination_report(documents(spark, root), benchmark)
