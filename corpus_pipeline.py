"""From raw documents to token ids: clean, deduplicate, mix and encode.

Each stage takes what the one before it kept.  Its result is written as Parquet in the
session's shared folder and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotscope.llm.bpe import encode_texts
from lotscope.llm.exact_dedup import drop_duplicates
from lotscope.llm.near_dedup import drop_near_duplicates
from lotscope.llm.quality_rules import drop_low_quality
from lotscope.llm.queries import documents, tokenizer_file
from lotscope.llm.source_mixing import draw_mixture
from lotscope.sources.tables import run_folder


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first of all documents with the same text."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample balanced by source, language and topic."""
    return draw_mixture(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and token ``ids``, and the text they ``decoded`` to."""
    return encode_texts(docs, tokenizer_file("byte_bpe_50k.json"), decode=True)


STAGES = [
    ("quality rules", reject_low_quality),
    ("exact duplicates", remove_exact_copies),
    ("near duplicates", remove_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    folder = run_folder(spark, "corpus")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
