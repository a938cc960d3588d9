"""The language model: base columns against plain Python, word order, spelling, odd rows."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from lotscope.llm import pitman_yor

SUBJECTS = "the dealer|a buyer|the old driver|my neighbour|every seller".split("|")
VERBS = "sold|bought|washed|returned|painted".split("|")
OBJECTS = "a red car|the small van|an open trailer|two used trucks|the blue bus".split("|")


def sentence(rng) -> str:
    return f"{rng.choice(SUBJECTS)} {rng.choice(VERBS)} {rng.choice(OBJECTS)}"


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Made-up sentences, some of them with the words shuffled under ids from 10,000 on."""
    rng = np.random.default_rng(3)
    found: list[tuple[int | None, str | None]] = []
    for i in range(600):
        text = " and ".join(sentence(rng) for _ in range(6))
        found.append((i, text))
        if zlib.crc32(str(i).encode()) % 5 == 1:
            copy = next(c for c in range(10_000 + 100 * i, 10_100 + 100 * i) if zlib.crc32(str(c).encode()) % 5 == 1)
            found.append((copy, " ".join(rng.permutation(text.split()))))
    odd = [None, "", " \n\t", "Cars  CARS\vcars", "é ñandú ñ 東京", "long " * 30_000]
    return found + [(900 + i, t) for i, t in enumerate(odd)] + [(None, "no id"), (None, None), (900, "same id"), (900, "same id")]


@pytest.fixture(scope="module")
def scored(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, hash string, block int")
    return pitman_yor.language_model_report(docs).collect()


def test_base_columns_follow_word_counts(rows, scored):
    def tokens(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]

    def held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    counts = Counter(t for i, text in rows if not held_out(i) for t in tokens(text))
    total = sum(counts.values())
    expected = []
    for i, text in rows:
        found = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in found)
        expected.append((str(i), held_out(i), len(found), sum(counts[t] > 0 for t in found), total, round(base, 4)))
    got = [(str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in scored]
    assert sorted(got) == sorted(expected)
    assert all(-math.inf < r.score < 0 for r in scored)


def test_word_order_counts(scored):
    by_id = {r.doc_id: r for r in scored}
    pairs = [(by_id[i // 100 - 100], r) for i, r in by_id.items() if i and i >= 10_000]
    assert len(pairs) > 80
    assert all(written.score > shuffled.score + 10 for written, shuffled in pairs)
    assert all(written.score > written.base_score for written, _ in pairs)


def test_unseen_words_have_the_probability_of_their_spelling(spark):
    held = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 5 == 1][:2]
    stems, ends = "work play call walk talk jump turn need".split(), "ing ed er s".split()
    known = [s + e for s in stems for e in ends if s + e != "jumping"]
    docs = [(i, " ".join(known)) for i in range(50)] + [(held[0], "jumping"), (held[1], "gnxqzjp")]
    got = {r.doc_id: r for r in pitman_yor.language_model_report(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[held[0]].n_known == got[held[1]].n_known == 1
    assert got[held[0]].score > got[held[1]].score + 1


def test_next_class_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    classes, doc = rng.integers(1, 256, 5000), np.sort(rng.integers(0, 40, 5000))
    entries, customers = np.unique(pitman_yor.class_entries(classes, doc, 41), return_counts=True)
    chances = pitman_yor.sample_contexts(entries, customers, pitman_yor.CLASS_CONTEXTS)
    assert np.allclose(chances.reshape(-1, 256).sum(axis=1), 1)


def test_contexts_start_anew_in_each_document():
    entries = pitman_yor.class_entries(np.array([5, 6, 7]), np.array([0, 0, 2]), 3)
    parts = [(e % 256, e // 256 % 256, e // 65536) for e in entries.tolist()]
    assert parts == [(5, 0, 0), (6, 5, 0), (0, 6, 5), (0, 0, 0), (7, 0, 0), (0, 7, 0)]


def test_every_word_is_a_context_of_its_own(spark):
    # 400 made-up pairs of words that all end alike, and 200 other words that are more frequent.
    rng = np.random.default_rng(5)
    pairs = [(f"a{i:03}xy", f"b{i:03}xy") for i in range(400)]
    train = [i for i in range(3000) if zlib.crc32(str(i).encode()) % 5 != 1][:600]
    others = [f"c{i}" for i in range(200)]
    docs = [(i, " ".join([*others, *(w for p in rng.permutation(400)[:40] for w in pairs[p])])) for i in train]
    held = [i for i in range(3000, 3100) if zlib.crc32(str(i).encode()) % 5 == 1][:2]
    docs.append((held[0], " ".join(w for p in range(40) for w in pairs[p])))
    docs.append((held[1], " ".join(w for p in range(40) for w in (pairs[p][0], pairs[39 - p][1]))))
    got = {r.doc_id: r for r in pitman_yor.language_model_report(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert abs(got[held[0]].base_score - got[held[1]].base_score) < 1e-6
    # Each of the 40 second words is hundreds of times as likely after its own first word.
    assert got[held[0]].score > got[held[1]].score + 40


def test_probabilities_after_a_word_add_up_to_one():
    counts = np.array([0.0, 1, 2, 50, 0, 7])
    parent = np.log10([0.1, 0.2, 0.3, 0.2, 0.15, 0.05])
    chances = pitman_yor.after_word(counts, np.full(6, counts.sum()), np.full(6, pitman_yor.usual_tables(counts).sum()), parent)
    assert np.isclose((10**chances).sum(), 1)


@pytest.mark.parametrize("frequent", [[], [0, 9]])
def test_answers_do_not_depend_on_the_parts(frequent):
    texts = pa.chunked_array([["a b a b", None, "b a c"]])
    words = np.unique(np.concatenate([p.hashes(*p.spans(pitman_yor.NOT_SPACE), lower=True) for p in pitman_yor.slices(texts)]))
    hashes = np.append(pitman_yor.END, words)[: len(frequent)]
    parts = pitman_yor.Parts(5, hashes, np.full(len(hashes), 4))
    docs = pa.table({"block": [7] * 3, "text": texts, "trained": [True, True, False]})
    asked = pitman_yor._ask(parts)(docs)
    none = pa.table({"hash": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "chance": pa.array([], pa.float64())})
    alone = [asked.filter(pc.equal(asked["part"], part)) for part in asked["part"].unique()]
    answers = pa.concat_tables([pitman_yor._answer(rows, none) for rows in alone]).sort_by("part")
    counts = pitman_yor.unpack(answers["counts"].to_pylist())[pitman_yor.Block.of(texts, parts).pair_at]
    assert counts.tolist() == [1, 2, 1, 2, 1, 1, 0, 1, 0, 0]
    assert pitman_yor.unpack(answers["tables"].to_pylist()).sum() == 5
