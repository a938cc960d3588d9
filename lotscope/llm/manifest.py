"""A Merkle manifest of a dataset: one root digest, and for every row a proof against it.

Each row is a leaf.  The leaves of a source, in order of ``doc_id``, are hashed in runs of
three until one digest is left; the digests of all sources are then hashed likewise into
the root.  A row is genuine if its digest and its proof, the digests beside its path, lead
to the root.

A leaf's place is written in base 3.  Rows are brought together by source and block of
``FAN ** DIGITS`` places, and the digits are grouped away one after another, each time
nesting the child structs in their parent, without moving rows again.  The blocks are the
leaves of the next round, so each round divides the number of nodes by 729.  On the way
back every block is given the path above it (one row per block), and transforming and
exploding its nested children yields their proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotscope.operators.ranking import rank_values
from lotscope.sources.tables import shared_folder

#: Children of a node, and levels within one block.
FAN = 3
DIGITS = 6
BLOCK = FAN**DIGITS


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 over every field as its UTF-8 byte count, ``:`` and value, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    parts = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(part, F.lit("-")) for part in parts]), 256)


def _digests(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per tree and block, with the block's nodes nested in it.

    ``nodes`` has ``tree``, ``place`` (from 0), ``size`` (nodes of the tree), ``digest``
    and ``item``.  A node that is alone on its level of the tree is not hashed again.
    """
    digits = [(F.floor(F.col("place") / FAN**level) % FAN).alias(f"digit{level}") for level in range(DIGITS)]
    block = F.floor(F.col("place") / BLOCK).cast("long").alias("place")
    rows = nodes.select("tree", block, "size", *digits, "digest", F.col("item").alias("below"))
    rows = rows.repartition("tree", "place")
    for level in range(DIGITS):
        above = [f"digit{i}" for i in range(level + 1, DIGITS)]
        run = F.sort_array(F.collect_list(F.struct(f"digit{level}", "digest", "below")))
        rows = rows.groupBy("tree", "place", "size", *above).agg(run.alias("below"))
        hashed = F.when(F.col("size") > FAN**level, F.sha2(_digests(F.col("below")), 256))
        rows = rows.withColumn("digest", F.coalesce(hashed, F.col("below")[0]["digest"]))
    return rows


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of every round; in the last one, each tree is a single block."""
    rounds = []
    while True:
        blocks = _blocks(nodes).checkpoint()
        rounds.append(blocks)
        if blocks.filter(F.col("size") > BLOCK).isEmpty():
            return rounds
        size = F.ceil(F.col("size") / BLOCK).alias("size")
        nodes = blocks.select("tree", "place", size, "digest", F.col("place").alias("item"))


def _unfold(rounds: list[DataFrame], tops: DataFrame, kept: list[str]) -> DataFrame:
    """``item``, ``digest`` and ``path`` of every first node, with the ``kept`` columns of its tree.

    ``tops`` has a row for each ``tree`` with the path above it.  A path lists, from the
    node up, the digests ``before`` and ``after`` it in its run, each as one text.
    """
    above = tops.withColumn("place", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        rows = blocks.drop("digest").join(above, ["tree", "place"])
        for level in reversed(range(DIGITS)):

            def child(node: Column, at: Column) -> Column:
                before = _digests(F.slice("below", 1, at))
                after = _digests(F.slice("below", at + 2, FAN))
                step = F.array(F.struct(before.alias("before"), after.alias("after")))
                path = F.when(F.col("size") > FAN**level, F.concat(step, F.col("path"))).otherwise(F.col("path"))
                return F.struct(node["digest"].alias("digest"), node["below"].alias("below"), path.alias("path"))

            rows = rows.select("tree", "size", *kept, F.inline(F.transform("below", child)))
        above = rows.select("tree", *kept, "digest", "path", F.col("below").alias("place"))
    return above.withColumnRenamed("place", "item")


def root_of(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def check_texts(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Build the manifest of ``docs`` and check the texts in column ``received`` against it.

    Per row: ``doc_id``, ``leaf`` (its digest over ``doc_id``, ``source``, ``lang``,
    ``n_chars`` and ``text``), ``subroot`` (of its source), ``root``, ``path``,
    ``proof_sha256`` (over all digests of the path), ``folded_root`` (where the path leads
    from the received text) and ``verified`` (whether that is the root).

    Null fields count as such, unlike empty ones; rows without a source form one, which comes first.
    Rows that repeat an id stand in order of their digests, so equal rows are leaves of
    their own.  An empty table has no rows and no root.  Other columns are ignored.
    """
    shared_folder(docs.sparkSession)
    facts = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    source = F.col("source").cast("string")
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("tree"),
        "doc_id",
        leaf_digest(*facts, F.col("text")).alias("digest"),
        leaf_digest(*facts, F.col(received)).alias("found"),
    ).checkpoint()  # else sorting would hash all texts once more, to sample them
    ranked = rank_values(leaves, ["doc_id", "digest"], "tree", name="place", size="size")
    nodes = ranked.select("tree", F.col("place") - 1, "size", "digest", F.struct("doc_id", "found").alias("item"))
    rounds = _rounds(nodes.toDF("tree", "place", "size", "digest", "item"))

    sources = rank_values(rounds[-1].select("tree", "digest"), "tree", name="place", size="size")
    nodes = sources.select(F.lit("").alias("tree"), F.col("place") - 1, "size", "digest", F.col("tree").alias("item"))
    top_rounds = _rounds(nodes.toDF("tree", "place", "size", "digest", "item"))
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    top = top_rounds[-1].select("tree", F.col("digest").alias("root"), nothing.alias("path"))
    tops = _unfold(top_rounds, top, ["root"]).select(F.col("item").alias("tree"), "root", F.col("digest").alias("subroot"), "path")

    rows = _unfold(rounds, tops, ["subroot", "root"])
    beside = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    folded = rows.select(
        "item.doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "path",
        F.sha2(beside, 256).alias("proof_sha256"),
        root_of(F.col("item.found"), F.col("path")).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
