"""Vectorised views of the texts in an Arrow batch: words, lines and their hashes.

Python loops over single words are far too slow for whole corpora.  These
helpers look at the UTF-8 bytes of many documents at once and find word borders
and 64-bit word hashes with a few numpy passes.  All separators used here are
ASCII, so splitting the bytes equals splitting the characters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.session import ship_package

#: Text bytes handled at once; one longer document is still taken whole.  Every task has
#: arrays of many times this size.
SLICE_BYTES = 1_000_000

_U64 = np.uint64


def byte_table(members: bytes) -> np.ndarray:
    """Boolean table over the 256 byte values, true for ``members``."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


#: Bytes of words that end at white space (space, tab, line breaks).
NOT_SPACE = ~byte_table(b" \t\n\v\f\r")
#: Letters, digits and every non-ASCII byte.
ALPHANUMERIC = byte_table(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.Generator(np.random.PCG64(0x5EED))
_EXACT_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * _U64(2) + _U64(1)
_LOWER_CODES = _EXACT_CODES[LOWER]
_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_BACK = pow(_STEP, -1, 2**64)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, _U64), np.ones(1, _U64))


def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        built = []
        for base in (_STEP, _STEP_BACK):
            column = np.full(n, base, dtype=_U64)
            column[0] = 1
            built.append(np.multiply.accumulate(column))
        if n > 2 * SLICE_BYTES:  # do not keep tables for one huge document
            return built[0], built[1]
        _powers = (built[0], built[1])
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


class Slice:
    """Some consecutive documents of a batch, as one byte array.

    ``data`` holds all their UTF-8 bytes, ``bounds`` the n + 1 document borders.
    A null text is an empty one.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data = data
        self.bounds = bounds
        self.first = first
        self.n = len(bounds) - 1

    def spans(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of ``member`` bytes, never across documents."""
        if not len(self.data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        inside = member[self.data]
        before = np.empty_like(inside)
        before[0] = False
        before[1:] = inside[:-1]
        starts_of_docs = self.bounds[:-1][self.bounds[:-1] < len(inside)]
        before[starts_of_docs] = False
        after = np.empty_like(inside)
        after[-1] = False
        after[:-1] = inside[1:]
        after[starts_of_docs[starts_of_docs > 0] - 1] = False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def doc_of(self, starts: np.ndarray) -> np.ndarray:
        """Index of the document that holds each byte position."""
        return np.searchsorted(self.bounds, starts, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hash of each byte span; ``lower`` ignores the case of A-Z."""
        if not len(starts):
            return np.zeros(0, _U64)
        forward, back = _powers_upto(len(self.data) + 1)
        codes = (_LOWER_CODES if lower else _EXACT_CODES)[self.data]
        sums = np.zeros(len(self.data) + 1, dtype=_U64)
        np.cumsum(codes * forward[: len(codes)], out=sums[1:])
        raw = (sums[ends] - sums[starts]) * back[starts]
        return mix(raw + (ends - starts).astype(_U64) * _U64(0xD6E8FEB86659FD93))

    def text(self, start: int, end: int) -> str:
        return self.data[start:end].tobytes().decode("utf-8", "replace")


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about ``limit`` bytes of whole documents."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, values = column.buffers()
    dtype = np.int64 if wide else np.int32
    bounds = np.frombuffer(offsets, dtype=dtype, count=len(column) + 1, offset=column.offset * dtype().itemsize) if len(column) else np.zeros(1, dtype)
    bounds = bounds.astype(np.int64)
    data = np.frombuffer(values, dtype=np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), len(column))
        yield Slice(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at], at)
        at = to


def counts_by_doc(docs: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(docs, minlength=n).astype(np.int64)


def ragged(offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices that gather ``lengths[i]`` consecutive items from each ``offsets[i]``."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.repeat(offsets - (ends - lengths), lengths) + np.arange(total)


def release_memory() -> None:
    """Give freed memory back to the system, where it can tell."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def arrow_map(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package available to the executors.

    Spark keeps idle Python workers, so each task gives back the memory of its tables.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return df.mapInArrow(run, schema)


def drop_rows(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame], named_only: bool = False) -> DataFrame:
    """The rows of ``docs`` but those that ``dropped`` finds, with all their columns.

    Rows are told apart by ``doc_id`` and content (text, language and source), so rows that
    share an id are judged one by one; equal rows stay or go together.  ``dropped`` gets
    ``docs`` with that identity in place of ``doc_id``, in the order of the ids, and
    returns the identities to drop in that column.  With ``named_only``, rows without a
    ``doc_id`` have none and stay.
    """
    content = [F.col(c).cast("string") for c in ("text", "lang", "source") if c in docs.columns]
    row = F.struct("doc_id", F.xxhash64(*content).alias("content"))
    if named_only:
        row = F.when(F.col("doc_id").isNotNull(), row)
    name = "dropped"
    while name in docs.columns:
        name += "_"
    gone = dropped(docs.withColumn("doc_id", row)).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(gone, row == F.col(name), "left_anti")
