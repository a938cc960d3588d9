"""Mixing a corpus to target weights by iterative proportional fitting.

Token counts are summed by source, language and topic.  Each cell of that table starts
with the same sampling rate; then the rates are scaled until the tokens of every source,
of every language and of every topic in turn meet their targets, again and again.  As no
rate may exceed 1, what a scarce group lacks is not made up by repeating its documents.
A document is drawn with its cell's rate by a hash of its id, so equal runs draw alike.

Every source and every language is a group of its own.  A table of few cells is fitted in
memory; a larger one stays in Spark, with the same steps and the rates stored after each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.llm.texts import NOT_SPACE, Slice, arrow_map, byte_table, counts_by_doc, drop_rows, slices
from lotscope.sources.tables import run_folder

MARGINS = ("source", "lang", "topic")
#: Cells that are fitted in memory; a table with more of them is fitted in Spark.
CELLS_IN_MEMORY = 200_000


TOPICS = ("table", "markup", "note", "article", "long form")
_SIGNS = byte_table(b"#*$%&|<>{}=")
_BARS = byte_table(b"|")
_FIRST_BYTES = ~byte_table(bytes(range(128, 192)))


def text_topics(part: Slice) -> np.ndarray:
    """A coarse topic of each document from the form of its text, as a place in ``TOPICS``."""

    def per_doc(members: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(members[part.data])])
        return np.diff(sums[part.bounds])

    size = per_doc(_FIRST_BYTES)
    return np.select(
        [50 * per_doc(_BARS) > size, 20 * per_doc(_SIGNS) > size, size < 400, size < 4000], [0, 1, 2, 3], 4
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    topics = pa.array(TOPICS)
    for batch in batches:
        for part in slices(batch.column("text")):
            starts, _ = part.spans(NOT_SPACE)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).slice(part.first, part.n) for c in ("doc_id", "source", "lang")),
                    topics.take(pa.array(text_topics(part))),
                    pa.array(counts_by_doc(part.doc_of(starts), part.n)),
                ],
                ["doc_id", *MARGINS, "n_tokens"],
            )


def fit_rates(
    tokens: np.ndarray, groups: list[np.ndarray], shares: list[np.ndarray], kept_share: float, rounds: int = 200
) -> np.ndarray:
    """Sampling rates (0 to 1) of the cells of a contingency table.

    ``groups`` has the group of each cell in every margin and ``shares`` the target shares
    of the margin's groups.  Stops when no rate moves by more than 1e-6; conflicting
    targets never quite agree, for which ``rounds`` is the limit.
    """
    rates = np.full(len(tokens), float(kept_share))
    budget = tokens.sum() * kept_share
    for _ in range(rounds):
        before = rates
        for group, share in zip(groups, shares):
            drawn = np.bincount(group, weights=tokens * rates, minlength=len(share))
            scale = np.where(drawn > 0, share * budget / np.maximum(drawn, 1e-9), 1.0)
            rates = np.minimum(1.0, rates * scale[group])
        if len(rates) == 0 or np.abs(rates - before).max() < 1e-6:
            break
    return rates


def rates_in_memory(cells: DataFrame, targets: dict[str, dict[str, float]], power: float, kept_share: float) -> DataFrame:
    """The rate of each cell of a small table."""
    table = cells.toPandas()
    groups, shares = [], []
    for margin in MARGINS:
        names, group = np.unique(table[margin].to_numpy(dtype=str), return_inverse=True)
        share = np.bincount(group, weights=table["tokens"], minlength=len(names)) ** power
        wanted = targets.get(margin, {})
        named = np.isin(names, list(wanted))
        share[~named] *= max(0.0, 1 - sum(wanted.values())) / max(share[~named].sum(), 1e-9)
        share[named] = [wanted[n] for n in names[named]]
        groups.append(group)
        shares.append(share)
    table["rate"] = fit_rates(table["tokens"].to_numpy(dtype=float), groups, shares, kept_share)
    schema = ", ".join(f"{m} string" for m in MARGINS) + ", rate double"
    rows = list(table[[*MARGINS, "rate"]].itertuples(index=False, name=None))
    return F.broadcast(cells.sparkSession.createDataFrame(rows, schema))


def rates_in_spark(
    cells: DataFrame, targets: dict[str, dict[str, float]], power: float, kept_share: float, rounds: int = 200
) -> DataFrame:
    """The rate of each cell of a table of any size, by the steps of ``fit_rates``."""
    spark = cells.sparkSession
    folder = run_folder(spark, "source-mixing")
    budget = (cells.agg(F.sum("tokens")).first()[0] or 0) * kept_share
    for margin in MARGINS:
        wanted = targets.get(margin, {})
        sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
        rest = sums.filter(~F.col(margin).isin(list(wanted))).agg(F.sum("part")).first()[0] or 0.0
        share = F.col("part") * (max(0.0, 1 - sum(wanted.values())) / max(rest, 1e-9))
        for name, fixed in wanted.items():
            share = F.when(F.col(margin) == name, F.lit(float(fixed))).otherwise(share)
        cells = cells.join(sums.select(margin, share.alias(f"{margin}_share")), margin)
    cells = cells.withColumn("rate", F.lit(float(kept_share))).withColumn("before", F.col("rate"))
    cells.write.parquet(f"{folder}/start")
    cells = spark.read.parquet(f"{folder}/start")
    for number in range(rounds):
        cells = cells.withColumn("before", F.col("rate"))
        for margin in MARGINS:
            drawn = cells.groupBy(margin).agg(F.sum(F.col("tokens") * F.col("rate")).alias("drawn"))
            scale = F.when(F.col("drawn") > 0, F.col(f"{margin}_share") * budget / F.greatest("drawn", F.lit(1e-9))).otherwise(1.0)
            path = f"{folder}/round-{number}-{margin}"
            cells.join(drawn, margin).withColumn("rate", F.least(F.lit(1.0), F.col("rate") * scale)).drop("drawn").write.parquet(path)
            cells = spark.read.parquet(path)
        if (cells.agg(F.max(F.abs(F.col("rate") - F.col("before")))).first()[0] or 0.0) < 1e-6:
            break
    return cells.select(*MARGINS, "rate")


def sampling_rates(
    docs: DataFrame,
    kept_share: float = 0.7,
    power: float = 0.7,
    targets: dict[str, dict[str, float]] | None = None,
) -> DataFrame:
    """Per document: its margins, ``n_tokens``, ``rate``, ``weight`` and whether it is ``drawn``.

    Tokens are words between white space, and ``kept_share`` of them are to be drawn.
    ``targets`` may name the shares of groups in a margin; all others get their present
    share to the given power, which favours small groups.  ``weight`` is 1 / rate, with
    which sums over drawn documents estimate those over all.  Null margins count as empty
    names; null and empty texts have no tokens and are drawn at their cell's rate;
    documents with the same id and cell are drawn together.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(
        "doc_id",
        *(F.coalesce(F.col(m).cast("string"), F.lit("")).alias(m) for m in MARGINS[:2]),
        F.col("text").cast("string").alias("text"),
    )
    # Texts are read once; both passes below take the few narrow columns stored here.
    path = f"{run_folder(spark, 'source-mixing')}/measures"
    schema = f"doc_id {kind}, source string, lang string, topic string, n_tokens long"
    arrow_map(texts, _measure, schema).write.parquet(path)
    rows = spark.read.schema(schema).parquet(path)
    cells = rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    fit = rates_in_memory if cells.count() <= CELLS_IN_MEMORY else rates_in_spark
    rates = fit(cells, targets or {}, power, kept_share)
    chance = (F.pmod(F.xxhash64("doc_id", F.lit("mixing")), F.lit(1 << 30)) + 0.5) / float(1 << 30)
    return rows.join(rates, list(MARGINS)).select(
        "doc_id", *MARGINS, "n_tokens", "rate", F.try_divide(F.lit(1.0), "rate").alias("weight"), (chance < F.col("rate")).alias("drawn")
    )


def draw_mixture(docs: DataFrame, kept_share: float = 0.7, power: float = 0.7) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; equal rows are drawn together."""
    return drop_rows(docs, lambda rows: sampling_rates(rows, kept_share, power).filter("not drawn"))
