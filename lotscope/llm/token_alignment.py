"""Cross-tokenizer alignment: which tokens of two vocabularies cover the same bytes.

Both tokenizers cut the same bytes.  Where tokens of both end together, a *group* ends;
the two tokens that end there are *linked*.  How often two ids are linked in the whole
corpus tells which tokens correspond.

Most texts are aligned where they are read, many at once.  A very long one is cut into
ranges that different tasks align.  The two tokenizers can not be cut at the same places,
so a range yields a ``Fragment``: an open head, whose group began earlier, closed groups,
and an open tail.  Joining fragments is associative, so a tree of small joins composes a
text's fragments in any grouping.

Counts of linked ids are looked up block by block: a block of texts asks once for each
pair of ids it holds.
"""

from __future__ import annotations

import hashlib
import os
import pickle
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotscope.llm.bpe import UnitTable, flattened, read_text_file
from lotscope.llm.texts import Slice, arrow_map, ragged, slices
from lotscope.sources.tables import run_folder

#: Bytes of the texts that are aligned at once and form a block.
BLOCK_BYTES = 1_500_000
#: Units that are encoded as one text; what the tokenizers hold for longer ones leaves the caches.
JOINED_UNITS = 2_000
#: Characters of one range of a very long text.
RANGE = 1 << 16
#: Fragments that one task joins at a time.
FAN = 8
#: Tells the ids of the second tokenizer from those of the first in one array.
_SECOND = 1 << 24
#: Stands for a stretch of text that the tokens do not give back.
_LOST = 1 << 25

#: Where the first tokenizer always cuts: a letter before anything in ASCII but a letter.
_LETTER_ENDS = regex.compile(r"(?<=\p{L})(?=[\x00-@\[-`{-\x7f])")


class Tokenizers:
    """Both tokenizers with the bytes of their tokens, and the units encoded so far."""

    def __init__(self, byte_spec: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer, decoders

        self.first = Tokenizer.from_str(byte_spec)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=piece_model)
        # The model puts a space before each text.  A line break after it keeps the space apart.
        self.lead = len(self.second.encode("\n"))

        letters = self._byte_letters()
        names = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        first = [bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode() for name in names]
        second = []
        self.adjacent: set[str] = set()
        for i in range(self.second.get_piece_size()):
            piece = self.second.id_to_piece(i)
            if self.second.is_byte(i):
                second.append(bytes([int(piece[3:5], 16)]))
            elif self.second.is_control(i) or self.second.is_unknown(i):
                second.append(b"")
            else:
                text = piece.replace("▁", " ")
                second.append(text.encode())
                self.adjacent.update(map("".join, zip(text, text[1:])))
        self.bytes = (first, second)
        self.lengths = tuple(np.array([len(t) for t in tokens], dtype=np.int64) for tokens in self.bytes)
        self.names = _names(len(first), len(second))
        self.units = UnitTable(self._encode_units, limit=500_000)

    @staticmethod
    def _byte_letters() -> dict[str, int]:
        """The printable letter that byte-level vocabularies write for each byte."""
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}

    def encode(self, side: int, texts: list[str]) -> list[list[int]]:
        """Ids of texts that the tokenizer of ``side`` cuts at both ends; ``[_LOST]`` if bytes are lost."""
        if side == 0:
            found = [e.ids for e in self.first.encode_batch_fast(texts, add_special_tokens=False)]
        else:
            found = [ids[self.lead :] for ids in self.second.encode(["\n" + t for t in texts], num_threads=1)]
        token = self.bytes[side]
        return [ids if b"".join([token[i] for i in ids]) == text.encode() else [_LOST] for ids, text in zip(found, texts)]

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers for each unit, in one array, and how many each unit has.

        Units are encoded as one text, as both tokenizers cut between them anyway.  Only
        those that end in white space or that the tokens may not give back are taken alone.
        """
        alone, plain = [], []
        for i, unit in enumerate(units):
            (alone if unit[-1].isspace() or "▁" in unit else plain).append(i)
        order, found, lengths = [], [], []
        for rows in (plain[i : i + JOINED_UNITS] for i in range(0, len(plain), JOINED_UNITS)):
            texts = [units[i] for i in rows]
            whole = "".join(texts)
            (a,), (b,) = (self.encode(side, [whole]) for side in (0, 1))
            if _LOST in (a[0], b[0]):
                alone += rows
                continue
            ends = np.cumsum([len(t) for t in (texts if whole.isascii() else map(str.encode, texts))])
            sides = np.array(a, dtype=np.int32), np.array(b, dtype=np.int32)
            cuts = [np.searchsorted(np.cumsum(self.lengths[side][ids]), ends, side="right") for side, ids in enumerate(sides)]
            n_a, n_b = (np.diff(c, prepend=0) for c in cuts)
            # The second ids of a unit follow its first ones.
            ids = np.empty(len(a) + len(b), dtype=np.int32)
            ids[np.arange(len(a)) + np.repeat(cuts[1] - n_b, n_a)] = sides[0]
            ids[np.arange(len(b)) + np.repeat(cuts[0], n_b)] = sides[1] + _SECOND
            order += rows
            found.append(ids)
            lengths.append(n_a + n_b)
        texts = [units[i] for i in alone]
        rest = [a + [_SECOND + x if x != _LOST else x for x in b] for a, b in zip(self.encode(0, texts), self.encode(1, texts))]
        ids, lengths = (np.concatenate([*x, y]) for x, y in zip((found, lengths), flattened(rest)))
        back = np.argsort(np.array(order + alone, dtype=np.int64))
        return ids[ragged((np.cumsum(lengths) - lengths)[back], lengths[back])], lengths[back]

    def cut(self, side: int, text: str, at: int) -> int:
        """The first place from ``at`` on where the tokenizer of ``side`` cuts, whatever stands around it."""
        if at <= 0 or at >= len(text):
            return min(max(at, 0), len(text))
        if side == 0:
            found = _LETTER_ENDS.search(text, at)
            return found.start() if found else len(text)
        while at < len(text) and text[at - 1 : at + 1] in self.adjacent:
            at += 1
        return at


class Names(NamedTuple):
    """Decimal ids with what follows them, within a group and at its end, for either tokenizer."""

    n_a: int
    n_b: int
    texts: pa.Array


@lru_cache(maxsize=1)
def _names(n_a: int, n_b: int) -> Names:
    texts = [b"%d%c" % (i, c) for n, ends in ((n_a, b",|"), (n_b, b",;")) for c in ends for i in range(n)]
    return Names(n_a, n_b, pa.array(texts, pa.binary()))


@lru_cache(maxsize=1)
def _tokenizers(byte_spec: str, piece_model: bytes) -> Tokenizers:
    """Kept by a Python worker from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizers(byte_spec, piece_model)


class Tokens(NamedTuple):
    """Tokens of both sides over the same bytes, with the byte offsets at which they end."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def common(self) -> np.ndarray:
        return np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)

    def within(self, low: int, high: int) -> Tokens:
        """Those that end after ``low`` and up to ``high``."""
        a = slice(*np.searchsorted(self.a_ends, [low, high], side="right"))
        b = slice(*np.searchsorted(self.b_ends, [low, high], side="right"))
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*map(np.concatenate, zip(self, other)))


def group_texts(names: Names, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups written as ``a1,a2|b1;a3|b2;``: the bytes, where each group ends in them, and the links.

    The last tokens of both sides must end together.
    """
    common = tokens.common()
    a_group, b_group = np.searchsorted(common, tokens.a_ends), np.searchsorted(common, tokens.b_ends)
    a_closes, b_closes = common[a_group] == tokens.a_ends, common[b_group] == tokens.b_ends
    rows = [tokens.a + a_closes * names.n_a, tokens.b + b_closes * names.n_b + 2 * names.n_a]
    order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
    text = names.texts.take(pa.array(np.concatenate(rows)[order]))
    _, offsets, data = text.buffers()
    last = np.cumsum(np.bincount(a_group, minlength=len(common)) + np.bincount(b_group, minlength=len(common)))
    ends = np.frombuffer(offsets, dtype=np.int32)[last].astype(np.int64) if len(last) else last
    links = (tokens.a[a_closes].astype(np.int64) << 32) | tokens.b[b_closes]
    return np.frombuffer(data, dtype=np.uint8)[: ends[-1] if len(ends) else 0], ends, links


class Closed(NamedTuple):
    """Whole groups: numbers of tokens, their text and links."""

    n_a: int = 0
    n_b: int = 0
    text: bytes = b""
    links: np.ndarray = np.zeros(0, np.int64)

    def __add__(self, other: Closed) -> Closed:
        return Closed(
            self.n_a + other.n_a, self.n_b + other.n_b, self.text + other.text, np.concatenate([self.links, other.links])
        )


class Fragment(NamedTuple):
    """What a range of a text knows of its alignment.

    ``head`` reaches up to the first place where both sides end, ``tail`` begins after the
    last one.  Without such a place all tokens are in ``head`` and ``closed`` is None.
    """

    head: Tokens
    closed: Closed | None
    tail: Tokens

    @staticmethod
    def of(names: Names, tokens: Tokens) -> Fragment:
        common = tokens.common()
        if not len(common):
            return Fragment(tokens, None, tokens.within(0, 0))
        top = max([*tokens.a_ends[-1:], *tokens.b_ends[-1:]])
        inner = closed(names, tokens.within(common[0], common[-1]))
        return Fragment(tokens.within(-1, common[0]), inner, tokens.within(common[-1], top))

    def join(self, names: Names, after: Fragment) -> Fragment:
        """The fragment of both ranges; ``after`` follows this one."""
        met = Fragment.of(names, (self.head if self.closed is None else self.tail) + after.head)
        if self.closed is None:
            head, groups = met.head, met.closed
        elif met.closed is None:
            head, groups = self.head, self.closed
        else:
            head, groups = self.head, self.closed + closed(names, met.head) + met.closed
        if after.closed is not None:
            return Fragment(head, groups + after.closed, after.tail)
        return Fragment(head, groups, met.head if self.closed is not None and met.closed is None else met.tail)

    def whole(self, names: Names) -> Closed:
        """All groups, once the fragment covers a whole text."""
        return closed(names, self.head) + (self.closed or Closed())


def closed(names: Names, tokens: Tokens) -> Closed:
    if not len(tokens.a):
        return Closed()
    text, _, links = group_texts(names, tokens)
    return Closed(len(tokens.a), len(tokens.b), text.tobytes(), links)


def _unit_cuts(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Units that both tokenizers encode on their own: up to a space after anything but white space.

    Bytes that may end a wide white space count as such, which only makes a unit longer.
    """
    data = part.data
    padded = np.concatenate([np.full(3, 32, np.uint8), data])
    third, second, before = padded[:-3], padded[1:-2], padded[2:-1]
    white = (before <= 32) | (before == 127)
    white |= (second == 0xC2) & ((before == 0x85) | (before == 0xA0))
    white |= (third >= 0xE1) & (third <= 0xE3) & ((second == 0x80) | (second == 0x81) | (second == 0x9A))
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[:-1] = (data == 32) & ~white
    cut[part.bounds] = True
    at = np.flatnonzero(cut)
    return at[:-1], at[1:]


def _block_number(counter: int) -> int:
    return (TaskContext.get().partitionId() << 32) | counter


def _block(number: int, ids: pa.Array, facts: list[tuple[int, int, int, str]], links: np.ndarray) -> pa.RecordBatch:
    """A row per text: numbers of tokens and groups, the groups, and for each link its place among
    the distinct pairs of the block.  The first row lists these and how often each occurs."""
    pairs, which, counts = np.unique(links, return_inverse=True, return_counts=True)
    which = which.astype(_place_type(len(pairs)))
    n_groups = np.array([f[2] for f in facts], dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(n_groups)]) * which.itemsize
    once = pa.array(np.concatenate([[0], np.full(len(facts), len(pairs))]).astype(np.int32))
    columns = {
        "block": pa.array(np.full(len(facts), number)),
        "doc_id": ids,
        **{name: pa.array([f[i] for f in facts], pa.int64()) for i, name in enumerate(("n_a", "n_b", "n_groups"))},
        "groups": pa.array([f[3] for f in facts], pa.string()),
        "links": pa.Array.from_buffers(
            pa.binary(), len(facts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(which.tobytes())]
        ),
        "pairs": pa.ListArray.from_arrays(once, pa.array(pairs)),
        "counts": pa.ListArray.from_arrays(once, pa.array(counts.astype(np.int64))),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _place_type(n: int) -> type:
    return np.uint16 if n <= 1 << 16 else np.uint32


def _written(text: bytes, digest: bool) -> str:
    """Groups as text without the last separator, or its SHA-256."""
    return hashlib.sha256(text[:-1]).hexdigest() if digest else text[:-1].decode()


def _align(byte_spec: str, piece_model: bytes, digest: bool):
    """Blocks of whole texts.  The column ``text`` begins with the added space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokenizers(byte_spec, piece_model)
        number = 0
        for batch in batches:
            for part in slices(batch.column("text"), BLOCK_BYTES):
                starts, ends = _unit_cuts(part)
                ids, lengths = known.units.ids(part, starts, ends)
                doc = np.repeat(part.doc_of(starts), lengths)
                lost = np.zeros(part.n, dtype=bool)
                lost[doc[ids == _LOST]] = True
                lost[np.diff(part.bounds) <= 1] = True
                ids, doc = ids[~lost[doc]], doc[~lost[doc]]
                second = ids >= _SECOND
                a, b = ids[~second], ids[second] - _SECOND
                tokens = Tokens(a, np.cumsum(known.lengths[0][a]), b, np.cumsum(known.lengths[1][b]))
                text, group_ends, links = group_texts(known.names, tokens)
                n_a, n_b = (np.bincount(doc[side], minlength=part.n) for side in (~second, second))
                # A group lies in the text of the token that ends it.
                a_common = np.isin(tokens.a_ends, tokens.b_ends, assume_unique=True)
                n_groups = np.bincount(doc[~second][a_common], minlength=part.n)
                cuts = np.concatenate([[0], group_ends])[np.concatenate([[0], np.cumsum(n_groups)])]
                raw = text.tobytes()
                facts = [
                    (x, y, n, _written(raw[i:j], digest) if n else "")
                    for x, y, n, i, j in zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), cuts[:-1].tolist(), cuts[1:].tolist())
                ]
                number += 1
                yield _block(_block_number(number), batch.column("doc_id").slice(part.first, part.n), facts, links)
        known.units.clear()

    return run


def _ranges(byte_spec: str, piece_model: bytes, size: int):
    """Each text as ranges of about ``size`` characters, with the part that each tokenizer takes of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokenizers(byte_spec, piece_model)
        number = 0
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                number += 1
                at_byte, low = 0, 0
                marks = [*range(0, len(text), size), len(text)]
                cuts = [[known.cut(side, text, at) for side in (0, 1)] for at in marks]
                for place, (here, after) in enumerate(zip(cuts, cuts[1:])):
                    at_byte += len(text[low : min(here)].encode())
                    low = min(here)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([_block_number(number)], pa.int64()),
                            batch.column("doc_id").slice(i, 1),
                            pa.array([place], pa.int64()),
                            pa.array([at_byte], pa.int64()),
                            pa.array([text[low : max(after)]], pa.string()),
                            pa.array([[x - low for x in (*here, *after)]], pa.list_(pa.int32())),
                        ],
                        ["block", "doc_id", "place", "at_byte", "text", "cuts"],
                    )

    return run


def _fragments(byte_spec: str, piece_model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokenizers(byte_spec, piece_model)
        for batch in batches:
            found = []
            for text, at_byte, (a0, b0, a1, b1) in zip(*(batch.column(c).to_pylist() for c in ("text", "at_byte", "cuts"))):
                sides = []
                for side, (low, high) in enumerate(((a0, a1), (b0, b1))):
                    (ids,) = known.encode(side, [text[low:high]]) if high > low else ([],)
                    if ids == [_LOST]:
                        sides = None
                        break
                    ids = np.array(ids, dtype=np.int64)
                    sides += [ids, at_byte + len(text[:low].encode()) + np.cumsum(known.lengths[side][ids])]
                found.append(pickle.dumps(sides and Fragment.of(known.names, Tokens(*sides))))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("block", "doc_id", "place")), pa.array(found, pa.binary())],
                ["block", "doc_id", "place", "fragment"],
            )

    return run


def _compose(rows: pa.Table, names: Names) -> Fragment | None:
    """One fragment for those that follow one another in a text; None if any part of it was lost."""
    whole, *others = [pickle.loads(x) for x in rows.sort_by("place").column("fragment").to_pylist()]
    for other in others:
        whole = whole and other and whole.join(names, other)
    return whole


def _joined(n_a: int, n_b: int):
    def run(rows: pa.Table) -> pa.Table:
        place = pa.array([rows.column("place")[0].as_py() // FAN], pa.int64())
        fragment = pa.array([pickle.dumps(_compose(rows, _names(n_a, n_b)))], pa.binary())
        columns = [rows.column("block")[:1], rows.column("doc_id")[:1], place, fragment]
        return pa.table(columns, ["block", "doc_id", "place", "fragment"])

    return run


def _finished(n_a: int, n_b: int, digest: bool):
    """A block of one long text, from the last fragments of it."""

    def run(rows: pa.Table) -> pa.Table:
        names = _names(n_a, n_b)
        fragment = _compose(rows, names)
        groups = fragment.whole(names) if fragment else Closed()
        facts = (groups.n_a, groups.n_b, len(groups.links), _written(groups.text, digest) if fragment else "")
        # Below zero, so as not to meet the blocks of shorter texts.
        number = -rows.column("block")[0].as_py()
        return pa.Table.from_batches([_block(number, rows.column("doc_id")[:1].combine_chunks(), [facts], groups.links)])

    return run


def _scored(texts: pa.Table, counted: pa.Table) -> pa.Table:
    """Per text of a block, its figures and what the corpus-wide counts say of its links."""
    order = np.argsort(counted.column("pair").to_numpy())
    figures = [counted.column(c).to_numpy()[order].astype(np.int64) for c in ("best", "count")]
    links = b"".join(texts.column("links").to_pylist())
    links = np.frombuffer(links, dtype=_place_type(len(order)))
    bounds = np.concatenate([[0], np.cumsum(texts.column("n_groups").to_numpy())])
    sums = [np.concatenate([[0], np.cumsum(x[links])]) for x in figures]
    n_best, count_sum = (pa.array(x[bounds[1:]] - x[bounds[:-1]], pa.int64()) for x in sums)
    facts = [texts.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")]
    return pa.table(
        [*facts, n_best, count_sum, texts.column("groups")],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
    )


def _vocabulary_sizes(byte_spec: str, piece_model: bytes) -> tuple[int, int]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    return Tokenizer.from_str(byte_spec).get_vocab_size(), SentencePieceProcessor(model_proto=piece_model).get_piece_size()


def read_binary_file(spark, path: str) -> bytes:
    """Content of a small file on any file system that Spark reads."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def align_tokens(
    docs: DataFrame, byte_level_file: str, piece_file: str, digest: bool = False, size: int = RANGE
) -> DataFrame:
    """Per text: how the tokens of two vocabularies cover it together.

    ``byte_level_file`` is a byte-level BPE vocabulary in JSON form and ``piece_file`` a
    piece model; both encode a space and the text, without special tokens.  Returns
    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links
    that the corpus holds at least as often as any other of their second id), ``count_sum``
    (how often the corpus holds the links, summed up) and ``groups``: the ids as
    ``a1,a2|b1;a3|b2,b3``, or with ``digest`` the SHA-256 of that.

    Null and empty texts, and those that the tokens do not give back exactly, have no
    tokens: zeros and an empty ``groups``.  Every row is a text of its own, also if it
    repeats another or has no ``doc_id``.  Texts of over ``size`` characters are aligned in
    ranges.  Other columns are ignored.
    """
    spark = docs.sparkSession
    files = read_text_file(spark, byte_level_file), read_binary_file(spark, piece_file)
    kind = docs.schema["doc_id"].dataType.simpleString()
    folder = run_folder(spark, "token-alignment")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.concat(F.lit(" "), text).alias("text"))
    long = F.length("text") > size
    schema = (
        f"block long, doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links binary, "
        "pairs array<long>, counts array<long>"
    )
    arrow_map(rows.filter(~long), _align(*files, digest), schema).write.parquet(f"{folder}/blocks")

    sizes = _vocabulary_sizes(*files)
    longest = rows.agg(F.max(F.length("text"))).first()[0] or 0
    if longest > size:
        ranges = arrow_map(
            rows.filter(long), _ranges(*files, size), f"block long, doc_id {kind}, place long, at_byte long, text string, cuts array<int>"
        ).repartition("block", "place")
        parts = f"block long, doc_id {kind}, place long, fragment binary"
        fragments = arrow_map(ranges, _fragments(*files), parts)
        left = -(-longest // size)
        while left > FAN:
            fragments = fragments.groupBy("block", F.floor(F.col("place") / FAN)).applyInArrow(_joined(*sizes), parts)
            left = -(-left // FAN)
        whole = fragments.groupBy("block").applyInArrow(_finished(*sizes, digest), schema)
        whole.write.mode("append").parquet(f"{folder}/blocks")

    blocks = spark.read.schema(schema).parquet(f"{folder}/blocks")
    held = blocks.select("block", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("counts").alias("count"))))
    second = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))  # as many rows as the first vocabulary has ids
    counted = (
        held.groupBy("pair").agg(F.sum("count").alias("count")).withColumn("best", (F.col("count") == F.max("count").over(second)).cast("int"))
    )
    asked = held.select(F.col("block").alias("asked_by"), "pair").join(counted, "pair")
    output = (
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    )
    return (
        blocks.select("block", "doc_id", "n_a", "n_b", "n_groups", "groups", "links")
        .groupBy("block")
        .cogroup(asked.groupBy("asked_by"))
        .applyInArrow(_scored, output)
    )
