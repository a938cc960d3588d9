"""Exact duplicates: texts that are equal but for the amount of white space.

Documents are grouped by a 128-bit hash of the normalised text, and the smallest
``doc_id`` of a group stays.  Equality does not rest on the hash: the grouping key
also holds the text itself, so texts are compared byte for byte inside a hash group
and colliding ones fall apart.  Copies are combined in every task before the
shuffle, so a text with millions of copies crosses the network once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.llm.texts import drop_rows


def _normalised(docs: DataFrame, *kept: str) -> DataFrame:
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = docs.select(*kept, text.alias("norm"))
    return rows.select(*kept, F.unhex(F.md5("norm")).alias("hash"), "norm")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    A null text counts as an empty one, and all empty texts form one group.  Null ids
    are larger than all others; a repeated ``doc_id`` is kept in each of its rows.
    """
    groups = (
        _normalised(docs, "doc_id")
        .groupBy("hash", "norm")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = _normalised(docs, "doc_id").select("doc_id", "hash", F.sha2("norm", 256).alias("text_sha256"))
    return rows.join(groups, ["hash", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows without a ``doc_id`` always stay.  Of several texts under one id, each is judged
    alone.  An empty table stays empty.
    """
    return drop_rows(docs, lambda rows: duplicate_groups(rows).filter("not kept"), named_only=True)
