"""A hierarchical Pitman-Yor language model of word pairs, word classes, words and their spelling.

Every word is a context of its own: a restaurant whose customers are the words that follow
it anywhere in the training texts, with the tables that so many customers take up on average
(a power of their number).  What opens a new table there comes from a parent that knows classes of words only, and so has something to
say about pairs that training has not seen.

In that parent, a word's class depends on the classes of the two words before it.  Each such
context is a restaurant whose tables are the customers of the next shorter context, so
contexts share what their common parent has learnt.  The most frequent words are classes of
their own, all others are grouped by their last two letters.

Within its class, a word has the probability that the restaurant of single words gives it.
That restaurant opens tables for words drawn from a base distribution, which spells them
from the last letter to the first; contexts of up to three bytes are restaurants again.  So
a word that training has not seen gets the probability of its spelling.

Seatings are sampled by Gibbs: every dish's customers leave and are seated again, given
all others.  The predictive probabilities of several samples are averaged.  Counting,
seating of words and scoring are Spark jobs.  Contexts are told apart by classes, so their
tables have at most 2**21 (classes) and 2**23 (spelling) entries and fit everywhere.

A document is scored next to the counts of its own words and pairs only: its block of
documents asks for them, so no task ever holds the whole vocabulary.  Pairs are counted
where they are asked for, in parts by their first word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotscope.llm.texts import LOWER, NOT_SPACE, Slice, arrow_map, mix, ragged, slices
from lotscope.llm.toxicity import fold
from lotscope.sources.tables import run_folder

#: Discounts of the contexts with 0 to 3 bytes or classes, and the strength of all restaurants.
DISCOUNTS = (0.2, 0.4, 0.6, 0.75)
STRENGTH = 1.0
#: Discount of the contexts of one word.
PAIR_DISCOUNT = 0.8
SWEEPS = 4
WORD_SAMPLES = 2
#: Documents whose words are looked up together.
BLOCK = 2048
#: Texts of more characters, and those without a ``doc_id``, are looked up on their own.
LONG = 65_536
#: Training tokens whose pairs are counted together, and the least number of such parts.
PART_TOKENS = 1 << 22
LEAST_PARTS = 64
#: Bytes of a packed number.  Words that follow the same word are told apart by as many.
_WIDTH = 5
_KINDS = 32
#: Letters a-z in either case, then digits, blanks, line breaks, punctuation, other signs
#: and bytes of non-ASCII characters.
KIND = np.full(256, 30, dtype=np.int64)
KIND[97:123] = KIND[65:91] = np.arange(26)
KIND[48:58] = 26
KIND[[32, 9]] = 27
KIND[[10, 11, 12, 13]] = 28
KIND[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = 29
KIND[128:] = 31
#: Different bytes, and different classes of words.
_BYTES = 256
#: Kinds told apart in each place before a byte or a word, the nearest first.
BYTE_CONTEXTS = (_KINDS, _KINDS, _KINDS)
CLASS_CONTEXTS = (_BYTES, _KINDS)
#: Words with a class of their own; class 0 is the end of a document.
FREQUENT = 191
#: Class of other words by their last byte and the one before it (0 if there is none).
ENDINGS = FREQUENT + 1 + (37 * np.arange(_BYTES)[:, None] + 11 * np.arange(_BYTES)) % (_BYTES - FREQUENT - 1)
#: Coarser kinds of the classes: the end, the 15 most frequent words, and the rest in 16 groups.
_COARSE = np.where(np.arange(_BYTES) < 16, np.arange(_BYTES), 16 + np.arange(_BYTES) % 16)
#: Stands for the end of a document among the word hashes.
END = np.uint64(0)


def _seed(number: int) -> np.uint64:
    return np.uint64(number * 0x9E3779B97F4A7C15 % 2**64)


def seat(customers: np.ndarray, new: np.ndarray, discount: float, codes: np.ndarray) -> np.ndarray:
    """Sampled number of tables for each dish, its customers taking seats in turn.

    ``new`` is the weight of a new table, against the customers seated already less the
    discount for each table.  Customers come in groups of an eighth of those before them,
    one at least.  ``codes`` seed the random numbers, so a retry draws the same.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    alive = np.flatnonzero(customers > 1)
    seated = 1
    while len(alive):
        group = max(1, seated // 8)
        size = np.minimum(customers[alive] - seated, group)
        t = tables[alive]
        chance = new[alive] / (new[alive] + np.maximum(seated - discount * t, 1e-9))
        draw = mix(codes[alive] + np.uint64(seated)).astype(np.float64) / 2.0**64
        tables[alive] = t + np.minimum(np.floor(size * chance + draw), size)
        seated += group
        alive = alive[customers[alive] > seated]
    return tables


def spell(part: Slice, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spelling entries of each word from its last byte to the first, then a stop, and their number.

    An entry is the context (kinds of the three bytes spelt before) and the byte, as one number.
    """
    lengths = ends - starts + 1
    last = np.cumsum(lengths) - 1
    place = np.arange(lengths.sum()) - np.repeat(last - lengths + 1, lengths)
    at = np.repeat(ends - 1, lengths) - place
    symbols = LOWER[np.append(part.data, np.uint8(0))[at]].astype(np.int64)
    symbols[last] = 0
    entries = symbols.copy()
    kinds = KIND[symbols]
    for back in range(1, len(BYTE_CONTEXTS) + 1):
        before = np.full(len(at), KIND[10])
        before[back:] = kinds[:-back] if len(at) > back else before[back:]
        before[place < back] = KIND[10]
        entries += before * (_BYTES * _KINDS ** (back - 1))
    return entries, lengths


def sample_contexts(
    entries: np.ndarray, customers: np.ndarray, contexts: tuple[int, ...], sweeps: int = SWEEPS
) -> np.ndarray:
    """Predictive probabilities of all entries, averaged over the later sweeps.

    An entry is a symbol below 256 and its context as one number, the nearest place first;
    ``contexts`` has the number of kinds in each place.
    """
    sizes = np.cumprod([_BYTES, *contexts]).tolist()
    below = [np.full(_BYTES, 1 / _BYTES)] + [np.full(n, 1 / _BYTES) for n in sizes]
    tables_at = [np.zeros(n // _BYTES) for n in sizes]
    average = np.zeros(sizes[-1])
    kept = 0
    for sweep in range(sweeps):
        seatings = []
        keys, guests = entries, customers
        for level in range(len(contexts), -1, -1):
            discount, room = DISCOUNTS[level], keys // _BYTES
            parents = keys % (sizes[level - 1] if level else _BYTES)
            new = (STRENGTH + discount * tables_at[level][room]) * below[level][parents]
            codes = mix(keys.astype(np.uint64) + _seed(sweep * 8 + level + 1))
            tables = seat(guests, new, discount, codes)
            tables_at[level] = np.bincount(room, weights=tables, minlength=sizes[level] // _BYTES)
            seatings.append((keys, guests, tables))
            sums = np.bincount(parents, weights=tables)
            keys = np.flatnonzero(sums)
            guests = sums[keys].astype(np.int64)
        for level, (keys, guests, tables) in enumerate(reversed(seatings)):
            discount = DISCOUNTS[level]
            total = np.bincount(keys // _BYTES, weights=guests, minlength=sizes[level] // _BYTES)
            share = (STRENGTH + discount * tables_at[level]) / (STRENGTH + total)
            parent = below[level].reshape(-1, _BYTES)
            chance = (share.reshape(-1, len(parent), 1) * parent).reshape(-1)
            chance[keys] += (guests - discount * tables) / (STRENGTH + total[keys // _BYTES])
            below[level + 1] = chance
        if 2 * sweep >= sweeps - 1:
            average += below[-1]
            kept += 1
    return average / kept


@dataclass(frozen=True)
class WordModel:
    """The word restaurant and the log probabilities (base 10) of the spelling entries."""

    tokens: int
    words: int
    discount: float
    tables: float
    spelling: np.ndarray

    def spelled(self, part: Slice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of each word's spelling."""
        if not len(starts):
            return np.zeros(0)
        entries, lengths = spell(part, starts, ends)
        return np.add.reduceat(self.spelling[entries].astype(np.float64), np.cumsum(lengths) - lengths)

    def new_table(self) -> float:
        return (STRENGTH + self.discount * self.tables) / (STRENGTH + self.tokens)

    def endings(self) -> np.ndarray:
        """Probability that a spelt word, seen or not, has the ending of each class."""
        outside = KIND[10] * _BYTES * _KINDS * (1 + _KINDS)
        last = self.spelling[outside + KIND[10] * _BYTES + np.arange(_BYTES)]
        before = self.spelling[outside + KIND[:, None] * _BYTES + np.arange(_BYTES)]
        # A stop in the first place is no word.
        chance = 10 ** (last[:, None] + before).astype(np.float64)[1:]
        return np.bincount(ENDINGS[1:].ravel(), weights=chance.ravel(), minlength=_BYTES)


def ending_classes(part: Slice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of each word by its ending; 0 for an empty one."""
    data = LOWER[np.append(part.data, np.uint8(0))]
    return np.where(ends > starts, ENDINGS[data[ends - 1], np.where(ends > starts + 1, data[ends - 2], 0)], 0)


@dataclass(frozen=True)
class ClassModel:
    """Classes of the frequent words (by ascending hash) and log probabilities (base 10).

    ``chances`` has those of the classes by context, ``sizes`` those of all words of a class
    in the restaurant of single words.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    chances: np.ndarray | None = None
    sizes: np.ndarray | None = None

    def classes(self, part: Slice, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        found = ending_classes(part, starts, ends)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            found = np.where(self.hashes[at] == hashes, self.numbers[at], found)
        return found


def class_entries(classes: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Class and context, as one number, of all words and then the end of each of ``n`` documents.

    Before its first word, a document has ends only.
    """
    symbols = np.zeros(len(classes) + n, dtype=np.int64)
    symbols[np.arange(len(classes)) + doc] = classes
    before = np.append(0, symbols[:-1])
    second = np.where(before > 0, np.append(0, before[:-1]), 0)
    return symbols + _BYTES * (before + _BYTES * _COARSE[second])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each partition with their counts; every text adds one end."""
    found: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []
    waiting = 0
    for batch in batches:
        for part in slices(batch.column("text")):
            starts, ends = part.spans(NOT_SPACE)
            keys, first, counts = np.unique(
                part.hashes(starts, ends, lower=True), return_index=True, return_counts=True
            )
            starts, ends = starts[first], ends[first]
            bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
            letters = part.data[ragged(starts, ends - starts)]
            words = pa.Array.from_buffers(
                pa.binary(), len(keys), [None, pa.py_buffer(bounds), pa.py_buffer(letters.tobytes())]
            )
            found.append((keys, counts, words))
            found.append((np.array([END]), np.array([part.n]), pa.array([b""], pa.binary())))
            waiting += len(keys)
            if waiting > 3_000_000:
                yield _merged(found)
                found, waiting = [], 0
    if found:
        yield _merged(found)


def _merged(found: list[tuple[np.ndarray, np.ndarray, pa.Array]]) -> pa.RecordBatch:
    keys, first, which = np.unique(np.concatenate([f[0] for f in found]), return_index=True, return_inverse=True)
    counts = np.bincount(which, weights=np.concatenate([f[1] for f in found])).astype(np.int64)
    words = pa.concat_arrays([f[2] for f in found]).take(pa.array(first))
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), words, pa.array(counts)], ["hash", "word", "n"])


def _word_slices(batch: pa.RecordBatch) -> tuple[Slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A batch of vocabulary rows as one slice with a span for each word."""
    column = batch.column("word").to_pylist()
    bounds = np.concatenate([[0], np.cumsum([len(w) for w in column])]).astype(np.int64)
    part = Slice(np.frombuffer(b"".join(column), dtype=np.uint8), bounds, 0)
    return part, bounds[:-1], bounds[1:], batch.column("n").to_numpy(), batch.column("hash").to_numpy().view(np.uint64)


def _seat_words(model: WordModel | None, sample: int):
    """Seat the words and count the spellings of those that start a table.

    The entry -1 has the number of tables.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_BYTES * _KINDS**3)
        seated = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            part, starts, ends, counts, hashes = _word_slices(batch)
            tables = _word_tables(model, part, starts, ends, counts, hashes, sample)
            entries, lengths = spell(part, starts, ends)
            totals += np.bincount(entries, weights=np.repeat(tables, lengths), minlength=len(totals))
            seated += int(tables.sum())
        keys = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(keys, -1).astype(np.int32)), pa.array(np.append(totals[keys], seated).astype(np.int64))],
            ["entry", "n"],
        )

    return run


def _word_tables(model, part, starts, ends, counts, hashes, sample: int) -> np.ndarray:
    if model is None:
        return np.ones(len(counts))
    new = (STRENGTH + model.discount * model.tables) * 10 ** model.spelled(part, starts, ends)
    return seat(counts, new, model.discount, hashes + _seed(sample + 1))


def _word_chances(model: WordModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            part, starts, ends, counts, hashes = _word_slices(batch)
            base = 10 ** model.spelled(part, starts, ends)
            chance = model.new_table() * base
            for sample in range(WORD_SAMPLES):
                tables = _word_tables(model, part, starts, ends, counts, hashes, WORD_SAMPLES + sample)
                chance += (counts - model.discount * tables) / (STRENGTH + model.tokens) / WORD_SAMPLES
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("hash"),
                    batch.column("n"),
                    pa.array(np.log10(chance)),
                    pa.array(base),
                    pa.array(ending_classes(part, starts, ends).astype(np.int32)),
                ],
                ["hash", "n", "chance", "base", "ending"],
            )

    return run


def _count_classes(model: ClassModel):
    """Counts of the classes by context, added up over the whole partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(int(np.prod([_BYTES, *CLASS_CONTEXTS])), dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                starts, ends = part.spans(NOT_SPACE)
                classes = model.classes(part, starts, ends, part.hashes(starts, ends, lower=True))
                totals += np.bincount(class_entries(classes, part.doc_of(starts), part.n), minlength=len(totals))
        keys = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(totals[keys])], ["entry", "n"])

    return run


def pack(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones, as those of small numbers compress well."""
    return numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :_WIDTH].T.tobytes()


def unpack(rows: list[bytes]) -> np.ndarray:
    numbers = np.zeros((sum(map(len, rows)) // _WIDTH, 8), dtype=np.uint8)
    at = 0
    for row in rows:
        places = np.frombuffer(row, dtype=np.uint8).reshape(_WIDTH, -1)
        numbers[at : at + places.shape[1], :_WIDTH] = places.T
        at += places.shape[1]
    return numbers.view(np.uint64).ravel()


@dataclass(frozen=True)
class Parts:
    """How contexts are dealt to ``number`` parts: by the word's hash.

    The followers of the most frequent words (by ascending hash) go to several parts each.
    """

    number: int
    hashes: np.ndarray
    shares: np.ndarray

    def shares_of(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=np.int64)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            found = np.where(self.hashes[at] == hashes, self.shares[at], found)
        return found


class Block(NamedTuple):
    """Words and pairs of some documents.

    A context is a word with one share of its followers.  ``contexts`` are in the order of
    their parts, ``pairs`` (the follower's short hash) in that of their contexts.
    """

    slices: list[tuple[Slice, np.ndarray, np.ndarray]]
    #: For each token, its place among the different words and that of its pair.
    word_at: np.ndarray
    pair_at: np.ndarray
    #: For each different word, its shares one after another, as places among the contexts.
    first_share: np.ndarray
    place: np.ndarray
    parts: np.ndarray
    contexts: np.ndarray
    followers: np.ndarray
    pairs: np.ndarray

    @staticmethod
    def of(texts: pa.ChunkedArray, parts: Parts) -> Block:
        found, tokens = [], []
        for part in slices(texts):
            starts, ends = part.spans(NOT_SPACE)
            symbols = np.full(len(starts) + part.n, END)
            symbols[np.arange(len(starts)) + part.doc_of(starts)] = part.hashes(starts, ends, lower=True)
            found.append((part, starts, ends))
            tokens.append(symbols)
        tokens = np.concatenate(tokens)
        words, word_at = np.unique(tokens, return_inverse=True)
        shares = parts.shares_of(words)
        first = np.cumsum(shares) - shares
        share = np.arange(shares.sum()) - np.repeat(first, shares)
        contexts = np.repeat(words, shares)
        part_of = (contexts + share.astype(np.uint64)).view(np.int64) % parts.number
        order = np.argsort(part_of, kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        # The end, which is the first word, stands before each document.
        before = np.append(0, word_at[:-1])
        short = tokens & np.uint64(2 ** (8 * _WIDTH) - 1)
        of_share = place[first[before] + (short % shares[before].astype(np.uint64)).astype(np.int64)]
        pairs, pair_at = np.unique(of_share.astype(np.uint64) << np.uint64(8 * _WIDTH) | short, return_inverse=True)
        followers = np.bincount((pairs >> np.uint64(8 * _WIDTH)).astype(np.int64), minlength=len(order))
        return Block(found, word_at, pair_at, first, place, part_of[order], contexts[order], followers, pairs)


def _ask(parts: Parts):
    """For each part, the contexts of a block with their followers, and how often training has them here."""

    def run(docs: pa.Table) -> pa.Table:
        block = Block.of(docs["text"], parts)
        # Each document has one end.
        trained = np.repeat(docs["trained"].to_numpy(), np.diff(np.flatnonzero(block.word_at == 0), prepend=-1))
        counts = np.bincount(block.pair_at, weights=trained, minlength=len(block.pairs))
        asked, first = np.unique(block.parts, return_index=True)
        bounds = np.append(first, len(block.parts))
        pair_bounds = np.append(0, np.cumsum(block.followers))[bounds]
        rows = [
            (block.contexts[i:j].tobytes(), pack(block.followers[i:j]), pack(block.pairs[k:n]), pack(counts[k:n]))
            for i, j, k, n in zip(bounds.tolist(), bounds[1:].tolist(), pair_bounds.tolist(), pair_bounds[1:].tolist())
        ]
        columns = [pa.array(c, pa.binary()) for c in zip(*rows)]
        number = pa.array(np.full(len(rows), docs["block"][0].as_py()))
        return pa.table([pa.array(asked), number, *columns], ["part", "block", "contexts", "followers", "pairs", "trained"])

    return run


def _answer(asked: pa.Table, words: pa.Table) -> pa.Table:
    """Counts over all blocks, in the order in which each block asks for them.

    For a context: how often training has the word, its log probability and the tables of
    its followers in this part.  For a pair: how often training has it.
    """
    contexts = asked["contexts"].to_pylist()
    hashes, which = np.unique(np.frombuffer(b"".join(contexts), dtype=np.uint64), return_inverse=True)
    followers = unpack(asked["followers"].to_pylist()).astype(np.int64)
    pairs = np.repeat(which.astype(np.uint64) << np.uint64(8 * _WIDTH), followers)
    pairs |= unpack(asked["pairs"].to_pylist())
    pairs, pair_at = np.unique(pairs, return_inverse=True)
    counts = np.bincount(pair_at, weights=unpack(asked["trained"].to_pylist()), minlength=len(pairs))
    tables = np.bincount((pairs >> np.uint64(8 * _WIDTH)).astype(np.int64), weights=usual_tables(counts), minlength=len(hashes))

    n, chances = np.zeros(len(hashes)), np.zeros(len(hashes), dtype=np.float32)
    known = words["hash"].to_numpy().view(np.uint64)
    if len(hashes) and len(known):
        at = np.minimum(np.searchsorted(hashes, known), len(hashes) - 1)
        held = hashes[at] == known
        n[at[held]] = words["n"].to_numpy()[held]
        chances[at[held]] = words["chance"].to_numpy()[held]

    ends = np.cumsum([len(c) // 8 for c in contexts]).astype(np.int64)
    pair_ends = np.append(0, np.cumsum(followers))[ends]
    by_context, by_pair = np.split(which, ends[:-1]), np.split(pair_at, pair_ends[:-1])
    columns = {
        "n": [pack(n[i]) for i in by_context],
        "chances": [chances[i].tobytes() for i in by_context],
        "tables": [pack(tables[i]) for i in by_context],
        "counts": [pack(counts[i]) for i in by_pair],
    }
    columns = {name: pa.array(rows[: len(contexts)], pa.binary()) for name, rows in columns.items()}
    return pa.table({"block": asked["block"], "part": asked["part"], **columns})


def usual_tables(customers: np.ndarray) -> np.ndarray:
    """About as many tables as a dish with so many customers has on average."""
    return np.floor(customers**PAIR_DISCOUNT)


def after_word(counts: np.ndarray, customers: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Log probability of a word after another, which it follows ``counts`` times in training.

    ``customers`` and ``tables`` are those of all words that follow the other; ``parent`` is the log probability from the classes.
    """
    new = np.log10(STRENGTH + PAIR_DISCOUNT * tables) + parent
    seen = np.flatnonzero(counts)
    new[seen] = np.log10(counts[seen] - PAIR_DISCOUNT * usual_tables(counts[seen]) + 10 ** new[seen])
    return new - np.log10(STRENGTH + customers)


def _score_block(model: WordModel, groups: ClassModel, parts: Parts):
    floor = np.log10(model.tokens + 0.5 * (model.words + 1))
    new_table = np.log10(model.new_table())

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block.of(docs["text"], parts)
        answers = answers.sort_by("part")
        n, tables, counts = (unpack(answers[c].to_pylist()).astype(np.float64) for c in ("n", "tables", "counts"))
        chances = np.frombuffer(b"".join(answers["chances"].to_pylist()), dtype=np.float32)
        # A word's own counts are where its first share is.
        n, chances = (x[block.place[block.first_share]] for x in (n, chances))
        tables = np.add.reduceat(tables[block.place], block.first_share)
        chances = np.where(n > 0, chances, new_table)
        base = np.log10(n + 0.5) - floor
        columns: list[list[np.ndarray]] = [[], [], [], []]
        low = 0
        for part, starts, ends in block.slices:
            doc = part.doc_of(starts)
            sizes = np.bincount(doc, minlength=part.n) + 1
            high = low + len(starts) + part.n
            at = block.word_at[low:high]
            before = np.append(0, at[:-1])
            words = np.arange(len(starts)) + doc
            classes = groups.classes(part, starts, ends, part.hashes(starts, ends, lower=True))
            chance = groups.chances[class_entries(classes, doc, part.n)].astype(np.float64)
            chance[words] += chances[at[words]] - groups.sizes[classes]
            new = np.flatnonzero(n[at[words]] == 0)
            chance[words[new]] += model.spelled(part, starts[new], ends[new])
            chance = after_word(counts[block.pair_at[low:high]], n[before], tables[before], chance)
            first = np.cumsum(sizes) - sizes
            columns[0].append(sizes)
            for column, values in zip(columns[1:], ((n > 0)[at].astype(np.int64), base[at], chance)):
                column.append(np.add.reduceat(values, first))
            low = high
        n_tokens, n_known, base_score, score = map(np.concatenate, columns)
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_tokens": n_tokens.astype(np.int64),
                "n_known": n_known.astype(np.int64),
                "base_score": base_score,
                "score": score,
            }
        )

    return run


def train_word_model(texts: DataFrame, folder: str) -> tuple[WordModel, DataFrame]:
    """The model of all words in ``text``, and the table of words with ``n`` and ``chance``."""
    spark = texts.sparkSession
    arrow_map(texts.select("text"), _count_words, "hash long, word binary, n long").groupBy("hash").agg(
        F.first("word").alias("word"), F.sum("n").alias("n")
    ).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    tokens, size, once, twice = words.agg(
        F.sum("n"), F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    tokens, discount = tokens or 0, min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    model = None
    for sample in range(WORD_SAMPLES):
        seated = arrow_map(words, _seat_words(model, sample), "entry int, n long")
        # At most 2**23 entries, whatever the number of words.
        rows = seated.groupBy("entry").agg(F.sum("n").alias("n")).toArrow()
        entries, customers = (rows[c].to_numpy().astype(np.int64) for c in ("entry", "n"))
        tables = float(customers[entries == -1].sum())
        order = np.argsort(entries)[(entries == -1).sum() :]
        spelling = np.log10(sample_contexts(entries[order], customers[order], BYTE_CONTEXTS)).astype(np.float32)
        model = WordModel(tokens, size, discount, tables, spelling)
    schema = "hash long, n long, chance double, base double, ending int"
    arrow_map(words, _word_chances(model), schema).write.parquet(f"{folder}/chances")
    return model, spark.read.parquet(f"{folder}/chances")


def train_class_model(texts: DataFrame, model: WordModel, words: DataFrame) -> ClassModel:
    """Classes of words and their probabilities after the classes of the two words before.

    This is the parent of the contexts of single words, which have no limit.
    """
    words = words.filter(F.col("hash") != int(END))
    frequent = words.orderBy(F.desc("n"), "hash").limit(FREQUENT).select("hash", "chance").toPandas()
    hashes = frequent["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    groups = ClassModel(hashes[order], order + 1)
    rows = arrow_map(texts.select("text"), _count_classes(groups), "entry int, n long")
    # At most 2**21 entries, whatever the number of texts.
    rows = rows.groupBy("entry").agg(F.sum("n").alias("n")).orderBy("entry").toArrow()
    entries, customers = (rows[c].to_numpy().astype(np.int64) for c in ("entry", "n"))
    chances = np.log10(sample_contexts(entries, customers, CLASS_CONTEXTS)).astype(np.float32)
    # A class has its known words and, in a new table, all others with its endings.
    sizes = model.endings()
    own_class = F.col("hash").isin(frequent["hash"].tolist())
    known = words.groupBy("ending").agg(
        F.sum("base").alias("base"), F.sum(F.when(~own_class, F.pow(F.lit(10.0), "chance"))).alias("chance")
    )
    rest = np.zeros(_BYTES)
    for row in known.collect():
        sizes[row.ending] -= row.base
        rest[row.ending] = row.chance or 0.0
    sizes = np.log10(rest + model.new_table() * np.maximum(sizes, 1e-9))
    sizes[1 : len(frequent) + 1] = frequent["chance"]
    return ClassModel(groups.hashes, groups.numbers, chances, sizes)


def deal_parts(model: WordModel, words: DataFrame) -> Parts:
    """Parts of about equal size, whatever the most frequent words are."""
    number = max(LEAST_PARTS, model.tokens // PART_TOKENS)
    # At most four words for each part are that frequent.
    frequent = words.filter(F.col("n") * (4 * number) >= model.tokens).select("hash", "n").toPandas()
    hashes = frequent["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    shares = 1 + frequent["n"].to_numpy(np.int64) * 4 * number // max(1, model.tokens)
    return Parts(number, hashes[order], np.minimum(shares, number)[order])


def score_texts(docs: DataFrame, held_out: Column, model: WordModel, groups: ClassModel, words: DataFrame) -> DataFrame:
    """``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every whole text.

    Pairs of words are learnt from the rows that are not ``held_out``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    alone = F.col("doc_id").isNull() | (F.length(F.col("text").cast("string")) > LONG)
    block = F.when(~alone, F.floor(F.col("doc_id").cast("double") / BLOCK).cast("long"))
    blocks = docs.select(
        F.coalesce(block, F.xxhash64("doc_id", "text")).alias("block"),
        "doc_id",
        F.col("text").cast("string").alias("text"),
        (~held_out).alias("trained"),
    ).groupBy("block")
    parts = deal_parts(model, words)
    asked = blocks.applyInArrow(
        _ask(parts), "part long, block long, contexts binary, followers binary, pairs binary, trained binary"
    )
    dealt = words.select(F.pmod("hash", F.lit(parts.number)).alias("part"), "hash", "n", "chance")
    answers = (
        asked.groupBy("part")
        .cogroup(dealt.groupBy("part"))
        .applyInArrow(_answer, "block long, part long, n binary, chances binary, tables binary, counts binary")
    )
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(
        _score_block(model, groups, parts),
        f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double",
    )


def language_model_report(docs: DataFrame) -> DataFrame:
    """Log probabilities (base 10) of all texts, with a fifth held out from training.

    Tokens are words between white space, A-Z in lower case, and one end per document; a
    null or empty text has the end alone.  ``base_score`` is that of word frequencies with
    0.5 added to each; there, all words that training has not seen are one outcome.
    ``score`` depends on the order of the words, and an unseen word has the probability of its
    spelling.  Rows without a ``doc_id`` are used for training; rows that share one are
    scored one by one.  An empty table has an empty result.
    """
    held_out = F.coalesce(fold("doc_id", 5) == 1, F.lit(False))
    texts = docs.filter(~held_out).select(F.col("text").cast("string").alias("text"))
    model, words = train_word_model(texts, run_folder(docs.sparkSession, "words"))
    groups = train_class_model(texts, model, words)
    return score_texts(docs, held_out, model, groups, words).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
