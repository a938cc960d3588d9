"""Byte-level BPE encoding and decoding with a public vocabulary file.

A text is cut into units at white space in such a way that each unit splits into
pre-tokens on its own; every distinct unit is then encoded once per task and the
ids of whole documents are gathered from that table.

One pre-token is encoded with a priority queue of merge ranks over a doubly
linked list of symbols: the lowest rank merges first, the left-most of equal
ranks before the others, and queue entries whose symbols have changed since are
skipped.  Decoding concatenates the byte strings of the vocabulary.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.llm.texts import NOT_SPACE, Slice, arrow_map, ragged, slices

#: Unicode white space; Python's own \s also takes U+001C to U+001F.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PRE_TOKENS = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+"
    rf"|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
)
#: First bytes of UTF-8 white space outside ASCII.
_WIDE_LEADS = np.zeros(256, dtype=bool)
_WIDE_LEADS[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_WIDE_WHITE = regex.compile("[\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]")


def _byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder for one vocabulary in the JSON form of public tokenizers."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        letters = _byte_letters()
        model = spec["model"]
        vocab = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*vocab.values(), *self.special.values()], default=-1) + 1
        self.tokens = [b""] * size
        for token, i in vocab.items():
            self.tokens[i] = token
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = [vocab[bytes([b])] for b in range(256)]
        #: Stands for a merged-away symbol and for the end of the list; no merge has it.
        self.none = size
        self.merged_ids: list[int] = []
        pairs: dict[int, dict[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            left, right = (bytes(letters[c] for c in part) for part in (left, right))
            pairs.setdefault(vocab[left], {})[vocab[right]] = rank
            self.merged_ids.append(vocab[left + right])
        #: For each left symbol, the lookup of the merge rank by the right symbol.
        self.rank_of = [pairs.get(i, {}).get for i in range(size + 1)]
        self.pattern = regex.compile(_PRE_TOKENS)
        self.specials = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special
            else None
        )
        self.token_bytes = np.frombuffer(b"".join(self.tokens), dtype=np.uint8)
        self.token_lengths = np.array([len(t) for t in self.tokens], dtype=np.int64)
        self.token_offsets = np.cumsum(self.token_lengths) - self.token_lengths

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token."""
        rank_of, merged_ids, none = self.rank_of, self.merged_ids, self.none
        ids = [*map(self.byte_ids.__getitem__, piece), none]
        n = len(ids) - 1
        # A queue entry is the merge's rank, then the position of its left symbol.
        bits = n.bit_length()
        queue = [
            rank << bits | i
            for i, left in enumerate(ids)
            if i < n and (rank := rank_of[left](ids[i + 1])) is not None
        ]
        if not queue:
            return ids[:-1]
        heapify(queue)
        mask = (1 << bits) - 1
        after = list(range(1, n + 2))
        before = list(range(-1, n))
        while queue:
            entry = heappop(queue)
            i = entry & mask
            j = after[i]
            if rank_of[ids[i]](ids[j]) != entry >> bits:
                continue  # one of the two symbols has been merged meanwhile
            ids[i] = merged = merged_ids[entry >> bits]
            ids[j] = none
            k = after[i] = after[j]
            before[k] = i
            if (rank := rank_of[merged](ids[k])) is not None:
                heappush(queue, rank << bits | i)
            h = before[i]
            if h >= 0 and (rank := rank_of[ids[h]](merged)) is not None:
                heappush(queue, rank << bits | h)
        return [i for i in ids if i != none]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the names of special tokens in it give their own ids."""
        parts = self.specials.split(text) if self.specials else [text]
        ids: list[int] = []
        for part in parts:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for piece in self.pattern.findall(part):
                    ids += self.merge(piece.encode())
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The vocabulary's byte strings of ``ids``, one after another."""
        return self.token_bytes[ragged(self.token_offsets[ids], self.token_lengths[ids])].tobytes()


def flattened(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in one array, and how many each list has."""
    lengths = np.array([len(x) for x in lists], dtype=np.int64)
    return np.fromiter((i for x in lists for i in x), dtype=np.int32, count=int(lengths.sum())), lengths


class UnitTable:
    """The ids of every unit met so far, in one flat array.

    ``encode`` returns the ids of some units in one array, and how many each unit has.
    Starts anew beyond ``limit`` units or tokens, which bounds its memory and
    changes no result.
    """

    def __init__(self, encode, limit: int = 600_000):
        self.encode = encode
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.index: dict[int, int] = {}
        self.pool = np.zeros(1 << 16, dtype=np.int32)
        self.offsets = np.zeros(1 << 14, dtype=np.int64)
        self.lengths = np.zeros(1 << 14, dtype=np.int64)
        self.used = 0

    def _grown(self, array: np.ndarray, need: int) -> np.ndarray:
        if need <= len(array):
            return array
        return np.concatenate([array, np.zeros(max(need, 2 * len(array)) - len(array), array.dtype)])

    def ids(self, part: Slice, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the given spans in order, and how many each span has."""
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        keys, first, which = np.unique(part.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.index) > self.limit or self.used > 8 * self.limit:
            self.clear()
        get = self.index.get
        rows = np.array([get(k, -1) for k in keys.tolist()], dtype=np.int64)
        new = np.flatnonzero(rows < 0)
        if len(new):
            raw = part.data.tobytes()
            at = first[new]
            flat, lengths = self.encode(
                [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[at].tolist(), ends[at].tolist())]
            )
            base = len(self.index)
            self.pool = self._grown(self.pool, self.used + len(flat))
            self.offsets = self._grown(self.offsets, base + len(new))
            self.lengths = self._grown(self.lengths, base + len(new))
            self.pool[self.used : self.used + len(flat)] = flat
            self.lengths[base : base + len(new)] = lengths
            self.offsets[base : base + len(new)] = self.used + np.cumsum(lengths) - lengths
            self.used += len(flat)
            rows[new] = base + np.arange(len(new))
            self.index.update(zip(keys[new].tolist(), range(base, base + len(new))))
        rows = rows[which]
        lengths = self.lengths[rows]
        return self.pool[ragged(self.offsets[rows], lengths)], lengths


def _cuts(part: Slice, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit borders: a word with the one space before it, and the white space around.

    Of a run of white space, the last character goes with the next word if it is a
    space and stands alone otherwise, as the pre-token pattern has it.  Documents
    marked in ``whole`` stay one unit.
    """
    data = part.data
    starts, ends = part.spans(NOT_SPACE)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[part.bounds] = True
    cut[ends] = True
    doc_start = part.bounds[part.doc_of(starts)]
    spaced = starts > doc_start
    cut[starts[spaced] - 1] = True
    alone = spaced & (data[np.maximum(starts - 1, 0)] != 32)
    cut[starts[alone]] = True
    for d in np.flatnonzero(whole):
        cut[part.bounds[d] + 1 : part.bounds[d + 1]] = False
    at = np.flatnonzero(cut)
    return at[:-1], at[1:]


def _unsafe_docs(part: Slice, codec: BytePairCodec) -> np.ndarray:
    """Documents with special tokens or wide white space, which units can't be cut from."""
    unsafe = np.zeros(part.n, dtype=bool)
    leads = np.flatnonzero(_WIDE_LEADS[part.data])
    if len(leads):
        follow = part.data[np.minimum(leads + 1, len(part.data) - 1)]
        lead = part.data[leads]
        odd = (lead == 0xC2) & ((follow == 0x85) | (follow == 0xA0)) | (lead != 0xC2)
        for d in np.unique(part.doc_of(leads[odd])):
            text = part.text(part.bounds[d], part.bounds[d + 1])
            unsafe[d] = _WIDE_WHITE.search(text) is not None
    if codec.special:
        raw = part.data.tobytes()
        for name in codec.special:
            at = raw.find(name.encode())
            while at >= 0:
                unsafe[part.doc_of(np.array([at]))] = True
                at = raw.find(name.encode(), at + 1)
    return unsafe


def _run_codec(spec: str, decode: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(spec)
        pieces: dict[str, list[int]] = {}

        def encode_units(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
            out = []
            if len(pieces) > 400_000:
                pieces.clear()
            for unit in units:
                if len(unit) > 200 or codec.specials and codec.specials.search(unit):
                    out.append(codec.encode(unit))
                    continue
                ids: list[int] = []
                for piece in codec.pattern.findall(unit):
                    known = pieces.get(piece)
                    if known is None:
                        known = pieces[piece] = codec.merge(piece.encode())
                    ids += known
                out.append(ids)
            return flattened(out)

        table = UnitTable(encode_units)
        for batch in batches:
            for part in slices(batch.column("text"), 1_000_000):
                starts, ends = _cuts(part, _unsafe_docs(part, codec))
                ids, lengths = table.ids(part, starts, ends)
                doc = part.doc_of(starts)
                bounds = np.zeros(part.n + 1, dtype=np.int64)
                np.cumsum(np.bincount(doc, weights=lengths, minlength=part.n).astype(np.int64), out=bounds[1:])
                columns = [
                    batch.column("doc_id").slice(part.first, part.n),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids, pa.int32())),
                ]
                if decode:
                    texts = [
                        codec.decode(ids[a:b]).decode("utf-8", "replace")
                        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())
                    ]
                    columns.append(pa.array(texts, pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    return run


def read_text_file(spark, path: str) -> str:
    """Content of a small text file on any file system that Spark reads."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def encode_texts(docs: DataFrame, tokenizer_file: str, decode: bool = False) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids`` and, if asked for, ``decoded``.

    ``tokenizer_file`` is a byte-level BPE vocabulary in JSON form.  A null or empty
    text has no ids and decodes to an empty text; null and repeated ``doc_id`` are
    kept as they are, one output row for each input row.  Other columns are ignored.
    """
    spec = read_text_file(docs.sparkSession, tokenizer_file)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids array<int>" + ", decoded string" * decode
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return arrow_map(rows, _run_codec(spec, decode), schema)


def encoded_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document, the number of its tokens and digests of its ids and decoded text.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256`` over
    the UTF-8 bytes of the text that the ids decode to.
    """
    return encode_texts(docs, tokenizer_file, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
