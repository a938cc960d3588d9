"""Shared benchmark passages against a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest

from lotscope.llm.decontamination import benchmark_passages

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, items string, runs long"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_passages(text, items, window):
    """(words, hit word places, item ids) by trying every window of every item."""
    listed = words(text)
    hit, named = set(), set()
    for item_id, item_text in items:
        item = words(item_text)
        size = min(window, len(item))
        for at in range(len(item) - size + 1) if item else []:
            for i in range(len(listed) - size + 1):
                if listed[i : i + size] == item[at : at + size]:
                    hit |= set(range(i, i + size))
                    named |= {item_id}
    return len(listed), hit, sorted(str(i) for i in named if i is not None)


def made_tables():
    rng = random.Random(3)
    some = ["a", "b", "the", "é", "Xy", "7", "日本"]

    def text(n):
        return "".join(rng.choice(some) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))

    items = [(i, text(rng.choice([0, 1, 3, 5, 9, 10, 11, 30]))) for i in range(60)]
    items += [(None, "no id but words"), (3, text(14)), (99, None), (98, "?!"), (97, "end of all")]
    docs = [(i, text(rng.choice([0, 2, 12, 60]))) for i in range(40)]
    for i in range(40, 80):  # copies with other case and punctuation, cut anywhere
        source = words(items[rng.randrange(60)][1])
        a = rng.randrange(len(source) + 1)
        docs.append((i, text(3) + " * ".join(source[a : a + 15]).upper().replace("É", "é") + " . " + text(3)))
    docs += [(None, None), (None, ""), (5, "End of ALL."), (5, "End of ALL."), (5, "no id, but WORDS"), (81, "x" * 200_000)]
    return docs, items


@pytest.mark.parametrize(("window", "part_bytes"), [(10, 4_000_000), (10, 700), (3, 4_000_000), (1, 4_000_000)])
def test_passages_equal_a_plain_search(spark, window, part_bytes):
    docs, items = made_tables()
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_passages(table, benchmark, window, part_bytes).collect()
    expected = []
    for doc_id, text in docs:
        n, hit, named = plain_passages(text, items, window)
        runs = [(i, min(j for j in range(i, n + 1) if j not in hit)) for i in sorted(hit) if i - 1 not in hit]
        expected.append((doc_id, n, len(hit), runs, named))
    key = lambda row: (str(row[0]), row[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_hit, [(x.first_word, x.end_word) for x in r.runs], r["items"]) for r in got), key=key) == sorted(expected, key=key)
    by_id = {i: t for i, t in docs if i is not None and i != 5}
    for r in got:  # the offsets lead to the same words in the original text
        for run in r.runs if r.doc_id in by_id else []:
            assert words(by_id[r.doc_id][run.start : run.end]) == words(by_id[r.doc_id])[run.first_word : run.end_word]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    docs = spark.createDataFrame([(1, "one two", "x", 1)], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_passages(none, items).count() == 0
    (row,) = benchmark_passages(docs, items).collect()
    assert (row.n_words, row.n_hit, row.runs, row["items"]) == (2, 0, [], [])
