"""Benchmark decontamination: find passages of test questions and answers in documents.

Texts are compared as sequences of words (letters and digits, A-Z in lower case), so
punctuation, spacing and case do not hide a copy.  A passage counts when ``window``
consecutive words of an item stand in a document; a shorter item counts as a whole.

One Aho-Corasick automaton holds the items.  Its letters are whole words, so a document is
scanned once, a step for each word.  Every window of an item contains one of the item's
blocks of half that length, cut end to end; only these blocks and the short items are
patterns, which keeps the automaton ten times smaller than one of all windows.  Where a
block is found, the words around it are compared with the item's.  Word places lead back
to character offsets of the original text.

An automaton covers at most about ``PART_BYTES`` of items, which bounds what is sent to
each task.  Items beyond that form further parts, each with a scan of its own, whose finds
are merged by document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.llm.texts import ALPHANUMERIC, arrow_map, ragged, slices

PART_BYTES = 4_000_000
#: Letters of the automaton.  Words beyond that number share letters, and the comparison tells them apart.
_LETTERS = 1_000_000
_RUN = "struct<first_word:long,end_word:long,start:long,end:long>"


def _letters(words: np.ndarray) -> str:
    """One character for each word number; 0 stands for words that no item has."""
    codes = np.where(words > 0, words % _LETTERS + 1, 0)
    codes = np.where(codes >= 0xD800, codes + 0x800, codes)
    return codes.astype("<u4").tobytes().decode("utf-32-le")


class ItemIndex:
    """The automaton over some items and what is needed to confirm its finds."""

    def __init__(self, texts: list[str], window: int):
        self.window = window
        self.block = (window + 1) // 2
        found = [
            (part.first + part.doc_of(starts), part.hashes(starts, ends, lower=True))
            for part in slices(pa.array(texts, pa.string()))
            for starts, ends in [part.spans(ALPHANUMERIC)]
        ]
        item = np.concatenate([x[0] for x in found] or [np.zeros(0, np.int64)])
        hashes = np.concatenate([x[1] for x in found] or [np.zeros(0, np.uint64)])
        self.known, words = np.unique(hashes, return_inverse=True)
        self.words = words + 1
        self.item = item
        lengths = np.bincount(item, minlength=len(texts))
        first = np.cumsum(lengths) - lengths
        self.bounds = np.append(first, len(item))
        letters = _letters(self.words)
        patterns: dict[str, list[int]] = {}
        for i in np.flatnonzero(lengths):
            a, n = int(first[i]), int(lengths[i])
            size = min(n, self.block) if n >= window else n
            for at in range(a, a + n - size + 1, size):
                patterns.setdefault(letters[at : at + size], []).append(at)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, pattern in enumerate(patterns):
            self.automaton.add_word(pattern, number)
        if patterns:
            self.automaton.make_automaton()
        self.sizes = np.array([len(p) for p in patterns], dtype=np.int64)
        self.places = np.array([at for found in patterns.values() for at in found], dtype=np.int64)
        self.counts = np.array([len(found) for found in patterns.values()], dtype=np.int64)
        self.offsets = np.cumsum(self.counts) - self.counts

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word among the items' words, or 0."""
        if not len(self.known):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at + 1, 0)

    def finds(self, words: np.ndarray, doc_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and item of every window that occurs in the documents' words."""
        hits = list(self.automaton.iter(_letters(words))) if len(self.sizes) else []
        if not hits:
            return (np.zeros(0, np.int64),) * 3
        last, pattern = np.array(hits, dtype=np.int64).T
        parts = []
        # Finds of very common blocks are compared some at a time, to bound the memory.
        for rows in np.split(np.arange(len(last)), np.flatnonzero(np.diff(np.cumsum(self.counts[pattern]) // 500_000)) + 1):
            times = self.counts[pattern[rows]]
            here = np.repeat(last[rows] + 1 - self.sizes[pattern[rows]], times)
            there = self.places[ragged(self.offsets[pattern[rows]], times)]
            parts.append(self._confirmed(words, doc_bounds, here, there))
        return tuple(np.concatenate(x) for x in zip(*parts))

    def _confirmed(self, words, doc_bounds, here, there):
        """Windows around the places where a document (``here``) and an item (``there``) share a pattern."""
        item = self.item[there]
        doc = np.searchsorted(doc_bounds, here, side="right") - 1
        low, high = self.bounds[item], self.bounds[item + 1]
        length = np.minimum(high - low, self.window)
        starts, sizes, items = [], [], []
        for back in range(self.block):
            a, b = here - back, there - back
            fits = (a >= doc_bounds[doc]) & (a + length <= doc_bounds[doc + 1]) & (b >= low) & (b + length <= high)
            rows = np.flatnonzero(fits)
            for i in range(self.window):
                left = length[rows] > i
                rows = rows[~left | (words[np.minimum(a[rows] + i, len(words) - 1)] == self.words[np.minimum(b[rows] + i, len(self.words) - 1)])]
            starts.append(a[rows])
            sizes.append(length[rows])
            items.append(item[rows])
        return np.concatenate(starts), np.concatenate(sizes), np.concatenate(items)


def _scan(ids: list[str | None], texts: list[str], window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, names = ItemIndex(texts, window), pa.array(ids, pa.string())
        for batch in batches:
            for part in slices(batch.column("text")):
                starts, ends = part.spans(ALPHANUMERIC)
                words = index.numbers(part.hashes(starts, ends, lower=True))
                n_words = np.bincount(part.doc_of(starts), minlength=part.n)
                bounds = np.concatenate([[0], np.cumsum(n_words)])
                at, size, item = index.finds(words, bounds)

                edge = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + size, -1)
                hit = np.cumsum(edge)[:-1] > 0
                cut = np.zeros(len(words) + 1, dtype=bool)
                cut[bounds] = True
                before = np.concatenate([[False], hit[:-1]]) & ~cut[:-1]
                after = np.concatenate([hit[1:], [False]]) & ~cut[1:]
                first, last = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)
                doc = part.doc_of(starts[first])
                runs = [first - bounds[doc], last + 1 - bounds[doc]]
                for edge_bytes in (starts[first], ends[last]):
                    runs.append(_characters(part, doc, edge_bytes))

                pairs = np.unique(np.stack([part.doc_of(starts[at]), item], axis=1), axis=0) if len(at) else np.zeros((0, 2), np.int64)
                structs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in runs], ["first_word", "end_word", "start", "end"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, part.n),
                        batch.column("text_hash").slice(part.first, part.n),
                        pa.array(n_words, pa.int64()),
                        pa.array(np.bincount(part.doc_of(starts[hit]), minlength=part.n), pa.int64()),
                        _lists(doc, part.n, structs),
                        _lists(pairs[:, 0], part.n, names.take(pa.array(pairs[:, 1]))),
                    ],
                    ["doc_id", "text_hash", "n_words", "n_hit", "runs", "items"],
                )

    return run


def _characters(part, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Character offsets, within their documents, of ascending byte offsets of a slice."""
    begins = (part.data & 0xC0) != 0x80
    so_far = np.concatenate([[0], np.cumsum(begins)]) if len(at) else np.zeros(1, np.int64)
    return so_far[at] - so_far[part.bounds[doc]]


def _lists(doc: np.ndarray, n: int, values: pa.Array) -> pa.ListArray:
    bounds = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), values)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document, the passages it shares with benchmark items.

    ``benchmark`` has ``item_id`` and ``text``.  Returns ``doc_id``, ``n_words``, ``n_hit``
    (words inside any shared window), ``runs`` (the stretches of such words: places of
    their words, and character offsets in the text) and ``items`` (the distinct ids, as
    text in ascending order, of the items with a shared window).

    Null and empty texts have no words and share nothing, on either side.  Every row of
    ``docs`` gives one row, repeated and missing ids included.  Rows of ``benchmark`` that
    repeat an id count as one item; those without an id mark words but are not listed.
    Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).filter(
        "text is not null"
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = max(1, math.ceil(total / part_bytes))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash long, n_words long, n_hit long, runs array<{_RUN}>, items array<string>"
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text") if n_parts > 1 else F.lit(0).cast("long"))
    scans = []
    for number in range(n_parts):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == number).collect()
        scans.append(arrow_map(rows, _scan([r.item_id for r in part], [r.text for r in part], window), schema))
    found = scans[0] if n_parts == 1 else _merged(scans)
    named = F.sort_array(F.array_distinct(F.filter("items", lambda i: i.isNotNull())))
    return found.select("doc_id", "n_words", "n_hit", "runs", named.alias("items"))


def _merged(scans: list[DataFrame]) -> DataFrame:
    """The finds of all scans by document; rows with equal id and text have equal finds."""
    n = len(scans)
    both = reduce(DataFrame.unionByName, scans)
    merged = both.groupBy("doc_id", "text_hash", "n_words").agg(
        (F.count(F.lit(1)) / n).cast("int").alias("copies"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("runs")))).alias("runs"),
        F.flatten(F.collect_list("items")).alias("items"),
    )
    start = F.struct(F.lit(None).cast(_RUN).alias("open"), F.array().cast(f"array<{_RUN}>").alias("done"))

    def join(state, run):
        touches = state["open"]["end_word"] >= run["first_word"]
        longer = F.struct(
            state["open"]["first_word"].alias("first_word"),
            F.greatest(state["open"]["end_word"], run["end_word"]).alias("end_word"),
            state["open"]["start"].alias("start"),
            F.greatest(state["open"]["end"], run["end"]).alias("end"),
        )
        closed = F.when(state["open"].isNull(), state["done"]).otherwise(F.concat(state["done"], F.array(state["open"])))
        return F.when(touches, F.struct(longer.alias("open"), state["done"].alias("done"))).otherwise(
            F.struct(run.alias("open"), closed.alias("done"))
        )

    def finish(state):
        return F.when(state["open"].isNull(), state["done"]).otherwise(F.concat(state["done"], F.array(state["open"])))

    runs = F.aggregate("runs", start, join, finish)
    return merged.withColumn("runs", runs).select(
        F.explode(F.array_repeat("doc_id", F.col("copies"))).alias("doc_id"),
        "n_words",
        F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end_word"] - r["first_word"]).alias("n_hit"),
        "runs",
        "items",
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, hit words, and number and digest of the items found in it."""
    return benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "runs",
    )
