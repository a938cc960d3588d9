"""Secrets in texts, found by one automaton for all rules in one pass over the bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.llm.automaton import Automaton, any_case
from lotscope.llm.texts import Slice, arrow_map, slices


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` is matched left-most and longest; a match counts if it also fits ``whole``.

    ``scanned`` is what the common automaton looks for, by default ``pattern``.  It must
    occur in every text part with a match that counts.
    """

    kind: str
    pattern: str
    whole: str
    scanned: str = ""


_KEY = (
    "(" + "|".join(any_case(w) for w in ("password", "passwd", "secret", "token", "api_?key")) + ")"
    "[\"']?\\x20*[:=]\\x20*[\"']?"
)

#: The three rules whose matches are reported under fixed names, in their order.
BASE_RULES = (
    SecretRule("assign", _KEY + "[A-Za-z0-9+/_.=-]+", _KEY + "[A-Za-z0-9+/_.=-]{6,}"),
    SecretRule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]+", "[0-9a-f]{24,}", "[0-9a-f]{24}"),
)
#: Public token formats: code hosting, chat, cloud and payment keys, private key blocks.
MORE_RULES = (
    SecretRule("github", "gh[opsru]_[A-Za-z0-9]+", "gh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", "AIza[A-Za-z0-9_-]+", "AIza[A-Za-z0-9_-]{35,}"),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]+", "[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


class SecretScanner:
    """All rules compiled together for scanning and one by one for exact borders."""

    def __init__(self, rules: tuple[SecretRule, ...]):
        self.rules = rules
        self.scan = Automaton([r.scanned or r.pattern for r in rules], search=True)
        self.single = [Automaton([r.pattern], search=False).prepare() for r in rules]
        self.whole = [Automaton([r.whole], search=False).prepare() for r in rules]

    def spans(self, part: Slice) -> list[tuple[int, int, int, int]]:
        """Document, start and end (bytes within it) and rule number of every secret."""
        breaks = part.bounds[1:-1]
        data = np.insert(part.data, breaks, 10)  # a line break ends every match
        where, found = self.scan.hits(data)
        if not len(where):
            return []
        resets = np.flatnonzero(self.scan.resets[data])
        after = np.searchsorted(resets, where)
        bounds = part.bounds + np.arange(part.n + 1)
        spans = []
        pieces, first = np.unique(after, return_index=True)
        for piece, rules in zip(pieces.tolist(), np.bitwise_or.reduceat(found, first).tolist()):
            low = int(resets[piece - 1]) + 1 if piece else 0
            high = int(resets[piece]) if piece < len(resets) else len(data)
            text = data[low:high].tobytes()
            doc = int(np.searchsorted(bounds, low, side="right")) - 1
            for k in range(len(self.rules)):
                if rules >> k & 1:
                    for start, end in self._matches(text, k):
                        spans.append((doc, low + start - int(bounds[doc]), low + end - int(bounds[doc]), k))
        return sorted(spans)

    def _matches(self, text: bytes, k: int) -> Iterator[tuple[int, int]]:
        """Left-most longest matches of rule ``k``, one after another; short ones are dropped."""
        at = 0
        while at < len(text):
            end = self.single[k].longest(text, at)
            if end < 0:
                at += 1
                continue
            if self.whole[k].longest(text[:end], at) == end:
                yield at, end
            at = end


def _scan(rules: tuple[SecretRule, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rules)
        for batch in batches:
            for part in slices(batch.column("text")):
                rows: list[list[dict]] = [[] for _ in range(part.n)]
                chars, chars_of = None, -1
                for doc, start, end, k in scanner.spans(part):
                    if doc != chars_of:
                        data = part.data[part.bounds[doc] : part.bounds[doc + 1]]
                        chars, chars_of = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]), doc
                    rows[doc].append({"kind": rules[k].kind, "start": int(chars[start]), "end": int(chars[end])})
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, part.n),
                        pa.array(rows, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))),
                    ],
                    ["doc_id", "secrets"],
                )

    return run


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Per document its ``secrets``: kind, start and end (exclusive) in characters.

    Matches of one rule never overlap, those of different rules may.  They are sorted by
    start, then by end and the order of the rules.  A null or empty text has none; rows
    with null or repeated ids are scanned like all others.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return arrow_map(
        rows, _scan(rules), f"doc_id {kind}, secrets array<struct<kind: string, start: long, end: long>>"
    )


def secret_summary(docs: DataFrame) -> DataFrame:
    """Counts of the base kinds per document, a digest of their places, and all places."""
    order = F.create_map(
        *(F.lit(x) for i, r in enumerate(BASE_RULES + MORE_RULES) for x in (r.kind, i))
    )

    def written(spans) -> F.Column:
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], order[s["kind"]], s["kind"], s["end"])))
        return F.array_join(
            F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def only(*kinds: str) -> F.Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    base = only(*(r.kind for r in BASE_RULES))
    counts = [F.size(only(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans")
    )
