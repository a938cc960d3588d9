"""Token ids in bit-packed binary files.

File layout, all little-endian:

* 8 bytes ``LSTOKENS``;
* the blocks: ``BLOCK`` ids each (the last one fewer), every id in the minimum
  number of bits for the vocabulary, id ``i`` of a block at bit ``i * bits``,
  every 64 ids padded to whole 64-bit words;
* per document its ``doc_id`` and the position of its first id, then the end;
* the offset of every block;
* a footer: bits per id, documents, ids, blocks, offset of the document table.

Any block can be unpacked alone with numpy, so a document is read without the
ids before it.  Every task writes one file under a name of its own and reports it;
the manifest lists the files of the tasks that succeeded, in ascending document
order, so retried tasks leave nothing that a reader could take for data.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotscope.llm.bpe import UnitTable, flattened, read_text_file
from lotscope.llm.texts import NOT_SPACE, Slice, arrow_map, byte_table, slices
from lotscope.sources.tables import run_folder

MAGIC = b"LSTOKENS"
#: Ids in one block, a multiple of 64.
BLOCK = 1 << 16
_FOOTER = struct.Struct("<5q")
#: Stands in the files for a null ``doc_id``.
_NO_ID = -(2**63)

MANIFEST = "part int, file string, n_docs long, n_tokens long"


def bits_for(vocabulary_size: int) -> int:
    """Bits that hold every id from 0 to ``vocabulary_size - 1``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits; 64 ids take ``bits`` 64-bit words."""
    padded = np.zeros((-(-len(ids) // 64), 64), dtype=np.uint64)
    padded.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(padded), bits), dtype="<u8")
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= padded[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= padded[:, lane] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed ``data``, as unsigned 32-bit integers."""
    words = np.frombuffer(data, dtype="<u8").reshape(-1, bits)
    ids = np.empty((len(words), 64), dtype=np.uint64)
    mask = np.uint64((1 << bits) - 1)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        ids[:, lane] = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            ids[:, lane] |= words[:, word + 1] << np.uint64(64 - shift)
    return (ids & mask).astype("<u4").reshape(-1)[:count]


class TokenFileWriter:
    """Writes documents one after another, holding at most one block of ids."""

    def __init__(self, file, bits: int):
        self.file = file
        self.bits = bits
        self.at = file.write(MAGIC)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0
        self.n_tokens = 0
        self.offsets: list[int] = []
        self.doc_ids: list[np.ndarray] = []
        self.starts: list[np.ndarray] = []

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents whose ids follow each other in ``ids``."""
        self.doc_ids.append(doc_ids.astype("<i8"))
        self.starts.append((self.n_tokens + np.cumsum(lengths) - lengths).astype("<i8"))
        self.n_tokens += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK:
            ids = np.concatenate(self.waiting)
            full = len(ids) // BLOCK * BLOCK
            for at in range(0, full, BLOCK):
                self._block(ids[at : at + BLOCK])
            self.waiting = [ids[full:]]
            self.n_waiting = len(ids) - full

    def _block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.at)
        self.at += self.file.write(pack(ids, self.bits))

    def close(self) -> tuple[int, int]:
        """Write what is left and the tables; returns the numbers of documents and ids."""
        if self.n_waiting:
            self._block(np.concatenate(self.waiting))
        n_docs = sum(map(len, self.doc_ids))
        for column in (*self.doc_ids, *self.starts):
            self.file.write(column.tobytes())
        self.file.write(np.array(self.offsets, dtype="<i8").tobytes())
        self.file.write(_FOOTER.pack(self.bits, n_docs, self.n_tokens, len(self.offsets), self.at))
        return n_docs, self.n_tokens


class TokenFile:
    """Random access to a token file by document number or id position."""

    def __init__(self, file):
        self.file = file
        size = file.size() if callable(getattr(file, "size", None)) else file.seek(0, os.SEEK_END)
        self.bits, self.n_docs, self.n_tokens, n_blocks, tables = _FOOTER.unpack(
            self._read(size - _FOOTER.size, _FOOTER.size)
        )
        head = np.frombuffer(self._read(tables, 16 * self.n_docs + 8 * n_blocks), dtype="<i8")
        self.doc_ids = head[: self.n_docs]
        self.starts = np.append(head[self.n_docs : 2 * self.n_docs], self.n_tokens)
        self.offsets = np.append(head[2 * self.n_docs :], tables)
        self.cached: tuple[int, np.ndarray | None] = (-1, None)

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def block(self, k: int) -> np.ndarray:
        """The ids of block ``k``; the latest one is kept for the next call."""
        if self.cached[0] != k:
            data = self._read(int(self.offsets[k]), int(self.offsets[k + 1] - self.offsets[k]))
            self.cached = (k, unpack(data, self.bits, min(BLOCK, self.n_tokens - k * BLOCK)))
        return self.cached[1]

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` to before ``end``, reading only their blocks."""
        parts = []
        while start < end:
            k, at = divmod(start, BLOCK)
            parts.append(self.block(k)[at : at + end - start])
            start += len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, "<u4"), *parts])

    def document(self, i: int) -> np.ndarray:
        """The ids of the ``i``-th document of this file."""
        return self.ids(int(self.starts[i]), int(self.starts[i + 1]))


@lru_cache(maxsize=1)
def _word_table(spec: str) -> UnitTable:
    """The ids of all words met so far, kept by a Python worker from task to task."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return UnitTable(lambda words: flattened([e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]))


#: Signs that always start a token of their own after a letter, and that no special token has.
_LETTERS = byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_SIGNS = byte_table(b'.,;:!?)"')


def _word_spans(piece: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Words between white space, apart from the punctuation that follows them."""
    starts, ends = piece.spans(NOT_SPACE)
    cuts = np.flatnonzero(_LETTERS[piece.data[:-1]] & _SIGNS[piece.data[1:]]) + 1
    cuts = cuts[~np.isin(cuts, piece.bounds)]
    return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))


def _write_part(spec: str, folder: str, end_id: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = _word_table(spec)
        part = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.bin"
        writer = None
        for batch in batches:
            for piece in slices(batch.column("text")):
                if writer is None:
                    file = store.open_output_stream(f"{base}/{name}")
                    writer = TokenFileWriter(file, bits)
                starts, ends = _word_spans(piece)
                ids, lengths = table.ids(piece, starts, ends)
                per_doc = np.bincount(piece.doc_of(starts), weights=lengths, minlength=piece.n).astype(np.int64)
                ids = np.insert(ids.astype(np.uint32), np.cumsum(per_doc), end_id)
                doc_ids = batch.column("doc_id").slice(piece.first, piece.n).fill_null(_NO_ID)
                writer.add(doc_ids.to_numpy(zero_copy_only=False), per_doc + 1, ids)
        if writer is not None:
            n_docs, n_tokens = writer.close()
            file.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "file": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    return run


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int
) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write all ids to ``folder``.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are ignored.
    Documents are written in ascending ``doc_id`` order, null ids first and repeated
    ones side by side.  A null or empty text has the end id alone; an empty table
    gives an empty manifest.  Words between white space are encoded once per task
    with the tokenizers library, which treats them independently of each other for
    vocabularies that drop white space.  Returns the manifest, one row per file.
    """
    spark = docs.sparkSession
    spec = read_text_file(spark, tokenizer_file)
    from tokenizers import Tokenizer

    bits = bits_for(max(Tokenizer.from_str(spec).get_vocab_size(), end_id + 1))
    store_folder(spark, folder)
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    manifest = f"{folder}/manifest"
    arrow_map(ordered, _write_part(spec, folder, end_id, bits), MANIFEST).write.parquet(manifest)
    return spark.read.schema(MANIFEST).parquet(manifest)


def store_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder for the binary files on whatever file system it names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def _read_parts(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{base}/{row['file']}") as file:
                    tokens = TokenFile(file)
                    for at in range(0, tokens.n_docs, 1000):
                        to = min(at + 1000, tokens.n_docs)
                        starts = tokens.starts[at : to + 1]
                        ids = tokens.ids(int(starts[0]), int(starts[-1]))
                        lists = pa.LargeListArray.from_arrays(
                            pa.array(starts - starts[0], pa.int64()), pa.array(ids.astype(np.int64))
                        ).cast(pa.list_(pa.int64()))
                        doc_ids = tokens.doc_ids[at:to]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(doc_ids, pa.int64(), mask=doc_ids == _NO_ID),
                                pa.array(starts[:-1] + row["first"], pa.int64()),
                                lists,
                            ],
                            ["doc_id", "start", "ids"],
                        )

    return run


def _digest_parts(folder: str):
    import zlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{base}/{row['file']}") as file:
                    tokens = TokenFile(file)
                    sums = [zlib.crc32(tokens.document(i)) for i in range(tokens.n_docs)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(tokens.doc_ids, pa.int64(), mask=tokens.doc_ids == _NO_ID),
                            pa.array(tokens.starts[:-1] + row["first"], pa.int64()),
                            pa.array(np.diff(tokens.starts), pa.int64()),
                            pa.array(sums, pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    return run


def _placed(manifest: DataFrame) -> DataFrame:
    """The manifest with the position of each file's first id among all ids.

    The driver holds one row for each file, which is one for each writing task.
    """
    spark = manifest.sparkSession
    first, rows = 0, []
    for row in manifest.orderBy("part").collect():
        rows.append((row.file, first))
        first += row.n_tokens
    if not rows:
        return spark.createDataFrame([], "file string, first long")
    return spark.createDataFrame(rows, "file string, first long").repartition(len(rows))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """All documents of the files: ``doc_id``, ``start`` (ids before it) and ``ids``."""
    return arrow_map(_placed(manifest), _read_parts(folder), "doc_id long, start long, ids array<long>")


def token_file_digests(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token files, read them back and return a checksum per document.

    ``ids_crc32`` is over the document's ids as little-endian 32-bit integers.
    """
    folder = run_folder(docs.sparkSession, "token-files")
    manifest = write_token_files(docs, tokenizer_file, folder, end_id)
    return arrow_map(
        _placed(manifest), _digest_parts(folder), "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
