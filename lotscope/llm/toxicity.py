"""Toxic texts, learnt from confirmed examples and unlabelled text.

Only texts that someone marked as toxic are known for certain; all others may be either.
A linear classifier is therefore trained with the non-negative positive-unlabelled risk:
with the share ``p`` of toxic texts, the risk on clean texts is what the unlabelled texts
give less ``p`` times what the toxic ones give, and never below zero.

Features are the different words of a text and the beginnings of words, which carry over
to endings that no example had.  They say whether a word occurs, not how often, so a long
text is not suspect for its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.llm.texts import ALPHANUMERIC, Slice, arrow_map, mix, slices

BITS = 22
#: Beginnings of words, in bytes, that are features beside the whole word.
BEGINNINGS = (4, 5, 6)


def features(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct feature numbers of every document, and how many it has."""
    starts, ends = part.spans(ALPHANUMERIC)
    doc = part.doc_of(starts)
    codes, docs = [part.hashes(starts, ends, lower=True)], [doc]
    for size in BEGINNINGS:
        long = ends - starts > size
        codes.append(mix(part.hashes(starts[long], starts[long] + size, lower=True) + np.uint64(size)))
        docs.append(doc[long])
    keys = (np.concatenate(docs).astype(np.uint64) << np.uint64(BITS)) | (np.concatenate(codes) >> np.uint64(64 - BITS))
    keys = np.unique(keys)
    numbers = (keys & np.uint64((1 << BITS) - 1)).astype(np.int32)
    return numbers, np.bincount((keys >> np.uint64(BITS)).astype(np.int64), minlength=part.n)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the few features that tell toxic texts, in ascending feature order."""

    numbers: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Score from 0 to 1 of documents given by their features."""
        sums = np.full(len(sizes), self.bias)
        if len(self.numbers):
            at = np.minimum(np.searchsorted(self.numbers, numbers), len(self.numbers) - 1)
            known = self.numbers[at] == numbers
            doc = np.repeat(np.arange(len(sizes)), sizes)[known]
            sums += np.bincount(doc, weights=self.weights[at[known]], minlength=len(sizes))
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def fit_toxicity(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = 400, lasso: float = 3e-4
) -> ToxicityModel:
    """Train on the feature lists of toxic and of unlabelled texts.

    ``unlabelled`` is a sample of all texts, toxic ones included in their share ``prior``.
    Features that are not clearly more common in toxic texts are left out first.  The
    loss is logistic; its steps follow Adam, with an absolute penalty on the weights.
    Without examples, every text gets a score near 0.
    """
    if not toxic or not unlabelled:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), -6.0)
    # Copies of one text say nothing new.
    toxic, unlabelled = (list({x.tobytes(): x for x in lists}.values()) for lists in (toxic, unlabelled))
    count = [np.bincount(np.concatenate(x), minlength=1 << BITS) for x in (toxic, unlabelled)]
    rate = count[0] / len(toxic)
    base = (count[1] + 1) / (len(unlabelled) + 1)
    # How unlikely the toxic count is at the base rate, as a negative logarithm.
    share, other = np.clip(rate, 1e-9, 1 - 1e-9), np.clip(base, 1e-9, 1 - 1e-9)
    surprise = len(toxic) * (share * np.log(share / other) + (1 - share) * np.log((1 - share) / (1 - other)))
    chosen = np.flatnonzero((count[0] >= 3) & (rate > 4 * base) & (surprise > 9))
    place = np.full(1 << BITS, -1, dtype=np.int64)
    place[chosen] = np.arange(len(chosen))

    def rows(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        doc = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        at = place[np.concatenate(lists)]
        return doc[at >= 0], at[at >= 0], len(lists)

    data = rows(toxic), rows(unlabelled)
    weights = np.zeros(len(chosen) + 1)  # the last one is the bias
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)

    def chances(sample) -> np.ndarray:
        doc, at, n = sample
        z = weights[-1] + np.bincount(doc, weights=weights[at], minlength=n)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def slope(sample, per_doc: np.ndarray) -> np.ndarray:
        doc, at, n = sample
        out = np.bincount(at, weights=per_doc[doc], minlength=len(weights)).astype(float)
        out[-1] += per_doc.sum()
        return out / n

    for step in range(1, rounds + 1):
        p_toxic, p_other = chances(data[0]), chances(data[1])
        clean_risk = -np.log1p(-p_other + 1e-12).mean() + prior * np.log1p(-p_toxic + 1e-12).mean()
        clean_slope = slope(data[1], p_other) - prior * slope(data[0], p_toxic)
        if clean_risk >= 0:
            gradient = prior * slope(data[0], p_toxic - 1) + clean_slope
        else:  # the estimate went below zero, which only overfitting does: step back
            gradient = -clean_slope
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        rate = 0.1 / np.sqrt(1 + step / 50)
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - rate * lasso, 0)
    used = weights[:-1] != 0
    return ToxicityModel(chosen[used].astype(np.int32), weights[:-1][used], float(weights[-1]))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            numbers, sizes = features(part)
            bounds = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").slice(part.first, part.n), pa.ListArray.from_arrays(bounds, pa.array(numbers))],
                ["toxic", "features"],
            )


def train_toxicity(
    docs: DataFrame, toxic_ids: DataFrame, prior: float, most_toxic: int = 4000, most_unlabelled: int = 12000
) -> ToxicityModel:
    """Fit the classifier on a bounded sample of ``docs``, chosen by a hash of ``doc_id``.

    ``toxic_ids`` names the confirmed toxic ones.  Samples are chosen from ids alone, so
    only their texts leave the scan.  Their features go to the driver: at most
    ``most_toxic`` and ``most_unlabelled`` texts, however large the tables are.
    """
    ids = docs.select("doc_id")

    def sample(among: DataFrame, most: int, toxic: bool) -> DataFrame:
        chosen = among.select("doc_id", F.xxhash64("doc_id").alias("h")).orderBy("h", "doc_id").limit(most)
        return docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").select(
            F.lit(toxic).alias("toxic"), F.col("text").cast("string").alias("text")
        )

    lists: dict[bool, list[np.ndarray]] = {True: [], False: []}
    toxic_ids = ids.join(toxic_ids, "doc_id", "left_semi")
    for among, most, toxic in ((toxic_ids, most_toxic, True), (ids, most_unlabelled, False)):
        found = arrow_map(sample(among, most, toxic), _extract, "toxic boolean, features array<int>")
        for column in found.toArrow()["features"].chunks:
            lists[toxic] += np.split(column.values.to_numpy(), column.offsets.to_numpy()[1:-1]) if len(column) else []
    return fit_toxicity(lists[True], lists[False], prior)


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                scores = model.scores(*features(part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, part.n), pa.array(scores)], ["doc_id", "score"]
                )

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; null texts count as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return arrow_map(rows, _score(model), f"doc_id {kind}, score double")


def fold(column: str, folds: int) -> F.Column:
    """Fold number of a row from the checksum of its id's decimal digits."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model learnt from the folds that are not held out.

    A third of the documents, by a checksum of ``doc_id``, is held out: neither their
    labels nor their texts are used for training.  The share of toxic texts is that among
    the labelled ones.
    """
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(
        ~held_out & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
    )
    share = known.agg(F.avg("toxic")).first()[0]
    texts = docs.select("doc_id", "text").filter(~held_out & F.col("doc_id").isNotNull())
    toxic = known.filter("toxic = 1").select("doc_id").distinct()
    model = train_toxicity(texts, toxic, prior=min(max(share or 0.01, 0.001), 0.5))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
