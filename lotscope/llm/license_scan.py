"""License and rights notices: a set-similarity join of text blocks with templates.

A template matches a block that contains a given share of its distinct words.  Words
are ordered by how many documents have them, the rarest first.  A block that reaches
the threshold must then have one of the first few words of a template (the prefix), so
only blocks around those words are looked at.  A block must also hold enough template
words, repeated ones included.  The result is the same as comparing every block with every
template.

Blocks are windows twice as long as the template, one beginning at every word, so a notice
counts wherever it stands and however it is broken into lines.  Only those that begin with
a template word need a look: moving others on to their next one loses nothing.  A phrase is a template whose words
must all be there, next to each other and in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.llm.texts import ALPHANUMERIC, Slice, arrow_map, slices


@dataclass(frozen=True)
class Notice:
    label: str
    text: str


#: Exact phrases, and the labels they give.
PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)
#: Opening words and later paragraphs of common notices.
TEMPLATES = (
    Notice("mit", "released under the MIT license"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and"
        " associated documentation files to deal in the software without restriction",
    ),
    Notice("apache-2.0", "licensed under the apache license version 2.0"),
    Notice("cc-by-nc", "licensed under CC BY-NC 4.0"),
    Notice("cc-by-sa", "licensed under CC BY-SA 4.0"),
    Notice(
        "gpl",
        "you can redistribute it and or modify it under the terms of the GNU general public license"
        " as published by the free software foundation",
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted"
        " provided that the following conditions are met",
    ),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2.0"),
    Notice(
        "mit",
        "the above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the software",
    ),
    Notice(
        "mit",
        "the software is provided as is without warranty of any kind express or implied including but not limited"
        " to the warranties of merchantability fitness for a particular purpose and noninfringement in no event"
        " shall the authors or copyright holders be liable for any claim damages or other liability whether in an"
        " action of contract tort or otherwise arising from out of or in connection with the software or the use or"
        " other dealings in the software",
    ),
    Notice(
        "apache-2.0",
        "unless required by applicable law or agreed to in writing software distributed under the license is"
        " distributed on an as is basis without warranties or conditions of any kind either express or implied see"
        " the license for the specific language governing permissions and limitations under the license",
    ),
    Notice(
        "gpl",
        "this program is distributed in the hope that it will be useful but without any warranty without even the"
        " implied warranty of merchantability or fitness for a particular purpose see the GNU general public license"
        " for more details",
    ),
    Notice(
        "bsd",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the"
        " following disclaimer in the documentation and or other materials provided with the distribution",
    ),
    Notice(
        "bsd",
        "this software is provided by the copyright holders and contributors as is and any express or implied"
        " warranties including but not limited to the implied warranties of merchantability and fitness for a"
        " particular purpose are disclaimed in no event shall the copyright holder or contributors be liable for any"
        " direct indirect incidental special exemplary or consequential damages including but not limited to"
        " procurement of substitute goods or services loss of use data or profits or business interruption however"
        " caused and on any theory of liability whether in contract strict liability or tort including negligence or"
        " otherwise arising in any way out of the use of this software even if advised of the possibility of such"
        " damage",
    ),
    Notice(
        "mpl-2.0",
        "if a copy of the MPL was not distributed with this file you can obtain one at http mozilla org MPL 2.0",
    ),
)

#: Words of blocks compared at once.
BLOCK_WORDS = 2_000_000


def _words(text: str) -> tuple[np.ndarray, Slice]:
    part = next(slices(pa.array([text])))
    return part.hashes(*part.spans(ALPHANUMERIC), lower=True), part


class NoticeIndex:
    """Templates and phrases with their words in order of rarity."""

    def __init__(self, phrases, templates, threshold: float, doc_counts: np.ndarray | None = None):
        self.phrases, self.templates, self.threshold = phrases, templates, threshold
        self.phrase_words = [_words(p.text)[0] for p in phrases]
        self.template_words = [np.unique(_words(t.text)[0]) for t in templates]
        self.vocabulary = np.unique(np.concatenate([*self.phrase_words, *self.template_words]))
        if doc_counts is None:
            doc_counts = np.zeros(len(self.vocabulary), dtype=np.int64)
        self.rank = np.empty(len(self.vocabulary), dtype=np.int64)
        self.rank[np.argsort(doc_counts, kind="stable")] = np.arange(len(self.vocabulary))
        #: Per template: the bit of each vocabulary word in one of several masks, its needed
        #: words and its prefix.
        self.bits, self.needed, self.prefixes = [], [], []
        for words in self.template_words:
            ids = np.searchsorted(self.vocabulary, words)
            ids = ids[np.argsort(self.rank[ids])]
            bits = np.zeros((-(-len(ids) // 64), len(self.vocabulary) + 1), dtype=np.uint64)
            order = np.arange(len(ids))
            bits[order // 64, ids] = np.uint64(1) << (order % 64).astype(np.uint64)
            self.bits.append(bits)
            need = int(np.ceil(threshold * len(ids) - 1e-9))
            self.needed.append(need)
            self.prefixes.append(np.isin(np.arange(len(self.vocabulary) + 1), ids[: len(ids) - need + 1]))

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary number of each word; the vocabulary's size for all others."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))

    def phrase_places(self, ids: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
        """Word positions where phrase ``k`` starts, found from its rarest word."""
        wanted = np.searchsorted(self.vocabulary, self.phrase_words[k])
        rarest = int(np.argmin(self.rank[wanted]))
        at = np.flatnonzero(ids == wanted[rarest]) - rarest
        at = at[(at >= 0) & (at + len(wanted) <= len(ids))]
        at = at[doc[at] == doc[at + len(wanted) - 1]]
        return at[(ids[at[:, None] + np.arange(len(wanted))] == wanted).all(axis=1)]

    def best_blocks(self, ids: np.ndarray, first: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a block that reaches the threshold of template ``k``, and its share."""
        size, need = len(self.template_words[k]), self.needed[k]
        span = len(_words(self.templates[k].text)[0])
        probes = np.flatnonzero(self.prefixes[k][ids])
        if not len(probes):
            return np.zeros(0, np.int64), np.zeros(0)
        places = np.flatnonzero(self.bits[k].any(axis=0)[ids])
        masks = self.bits[k][:, ids[places]]
        ends = np.append(first[1:], len(ids))
        stops = np.minimum(places + 2 * span, ends[doc[places]])
        inside = np.searchsorted(places, stops) - np.arange(len(places))
        next_probe = np.append(probes, len(ids))[np.searchsorted(probes, places)]
        tried = np.flatnonzero((inside >= need) & (next_probe < stops))
        count = np.zeros(len(tried), dtype=np.int64)
        step = max(1, BLOCK_WORDS // (2 * span))
        for i in range(0, len(tried), step):
            some = tried[i : i + step]
            ahead = np.arange(inside[some].max())
            at = np.minimum(some[:, None] + ahead, len(places) - 1)
            for bits in masks:
                seen = bits[at] * (ahead < inside[some, None])
                count[i : i + step] += np.bitwise_count(np.bitwise_or.reduce(seen, axis=1))
        good = count >= need
        docs, which = np.unique(doc[places[tried[good]]], return_inverse=True)
        best = np.zeros(len(docs), dtype=np.int64)
        np.maximum.at(best, which, count[good])
        return docs, best / size


def _count_words(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                starts, ends = part.spans(ALPHANUMERIC)
                hashes = part.hashes(starts, ends, lower=True)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = vocabulary[at] == hashes
                pairs = np.unique(part.doc_of(starts[hit]) * len(vocabulary) + at[hit])
                counts += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["word", "docs"])

    return run


def _scan(index: NoticeIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                starts, ends = part.spans(ALPHANUMERIC)
                ids = index.known(part.hashes(starts, ends, lower=True))
                doc = part.doc_of(starts)
                n_words = np.bincount(doc, minlength=part.n)
                first = np.cumsum(n_words) - n_words
                places: list[list[dict]] = [[] for _ in range(part.n)]
                notices: list[dict[str, float]] = [{} for _ in range(part.n)]
                for k, phrase in enumerate(index.phrases):
                    for at in index.phrase_places(ids, doc, k).tolist():
                        d = int(doc[at])
                        places[d].append({"label": phrase.label, "word": at - int(first[d])})
                for k, template in enumerate(index.templates):
                    for d, share in zip(*(x.tolist() for x in index.best_blocks(ids, first, doc, k))):
                        notices[d][template.label] = max(share, notices[d].get(template.label, 0.0))
                place = pa.struct({"label": pa.string(), "word": pa.int64()})
                notice = pa.struct({"label": pa.string(), "share": pa.float64()})
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, part.n),
                        pa.array(n_words.astype(np.int64)),
                        pa.array(places, pa.list_(place)),
                        pa.array([[{"label": a, "share": b} for a, b in x.items()] for x in notices], pa.list_(notice)),
                    ],
                    ["doc_id", "n_words", "phrases", "notices"],
                )

    return run


def find_notices(
    docs: DataFrame,
    phrases: tuple[Notice, ...] = PHRASES,
    templates: tuple[Notice, ...] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Per document: ``n_words``, ``phrases`` (label, first word) and ``notices`` (label, share).

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    ``notices`` has each template label once, with the largest share of a template's
    words in any block.  A null or empty text has no words and no notices; rows with null
    or repeated ids are scanned like all others.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    index = NoticeIndex(phrases, templates, threshold)
    counts = np.zeros(len(index.vocabulary), dtype=np.int64)
    # One row for each word of the templates, however large the table is.
    found = arrow_map(docs.select("text"), _count_words(index.vocabulary), "word long, docs long")
    for row in found.groupBy("word").agg(F.sum("docs").alias("docs")).collect():
        counts[row.word] = row.docs
    index = NoticeIndex(phrases, templates, threshold, counts)
    return arrow_map(
        docs,
        _scan(index),
        f"doc_id {kind}, n_words long, phrases array<struct<label: string, word: long>>,"
        " notices array<struct<label: string, share: double>>",
    )


def license_summary(docs: DataFrame) -> DataFrame:
    """Phrase counts and places, all labels and the best match of each document."""
    words = F.transform("phrases", lambda p: p["word"])
    base = F.transform("phrases", lambda p: p["label"])
    joined = F.transform("notices", lambda n: n["label"])
    share = F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0))

    def written(labels) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return find_notices(docs).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        written(base).alias("base_labels"),
        written(F.concat(base, joined)).alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(share).alias("score"),
    )
