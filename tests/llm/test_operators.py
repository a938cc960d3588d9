"""The training-data operators against plain Python versions on small tables.

The rows hold nulls, empty texts, repeated texts, odd white space and columns whose
names the operators use themselves.
"""

from __future__ import annotations

import itertools
import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lotscope.llm import (
    bpe,
    exact_dedup,
    license_scan,
    near_dedup,
    pitman_yor,
    quality_rules,
    secret_scan,
    source_mixing,
    token_files,
    toxicity,
)
from lotscope.llm.automaton import Automaton
from lotscope.sources.tables import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, hash long, n long, band string"
PROSE = " ".join(f"word{i % 37} and thing{i % 11}" for i in range(120))
TEXTS = [
    "a b  c\td\n",
    "a b c d ",
    None,
    "",
    " \n ",
    PROSE,
    PROSE + " more",
    PROSE.replace("word3 ", "other "),
    "It's 12,5 — ñandú  <|endoftext|> \n\n x",
    "All rights\nreserved. Licensed under CC BY-NC 4.0",
    "x " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "fr", None)[i % 3], f"s{i % 2}", 1, None, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates(docs, empty):
    got = by_id(exact_dedup.duplicate_groups(docs))
    same = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in enumerate(TEXTS)}
    for i, text in same.items():
        group = [j for j in same if same[j] == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(group), len(group), i == min(group))
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(same.values()))
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_near_duplicates(docs, empty):
    got = by_id(near_dedup.near_duplicate_groups(docs, width=4))
    sets = []
    for text in TEXTS:
        w = words((text or "").lower())
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(TEXTS)))
    for a, b in itertools.combinations(group[:], 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert [(got[i].n_shingles, got[i].component_id) for i in got] == [(len(sets[i]), group[i]) for i in got]
    assert near_dedup.drop_near_duplicates(empty).columns == empty.columns


def test_pruning_keeps_similar_pairs():
    needed = near_dedup.needed_matches(0.8, 1e-6)
    assert [n for n, _ in needed] == list(range(near_dedup.STEP, near_dedup.VALUES + 1, near_dedup.STEP))
    assert all(0.3 * n < m < 0.8 * n for n, m in needed)


def test_byte_pairs_follow_the_library(docs):
    known = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    got = by_id(bpe.encode_texts(docs, vocabulary("byte_bpe_50k.json"), decode=True))
    for i, text in enumerate(TEXTS):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].decoded == known.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, docs, empty):
    known = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    folder = run_folder(spark, "tokens")
    manifest = token_files.write_token_files(docs, vocabulary("word_bpe_49k.json"), folder, end_id=2)
    got = sorted(token_files.read_token_files(manifest, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == list(range(len(TEXTS)))
    start = 0
    for row, text in zip(got, TEXTS):
        assert row.start == start and row.ids == known.encode(text or "", add_special_tokens=False).ids + [2]
        start += len(row.ids)
    assert token_files.token_file_digests(empty, vocabulary("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packing_is_exact(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == 16 * bits * 8 and (token_files.unpack(packed, bits, 1000) == ids).all()


def test_automaton_matches_regular_expressions():
    pattern = "a(b|cd)*e{2,3}[x-z]?|k+"
    machine = Automaton([pattern], search=False).prepare()
    for size in range(6):
        for text in map("".join, itertools.product("abcdek", repeat=size)):
            found = max((n for n in range(1, size + 1) if re.fullmatch(pattern, text[:n])), default=-1)
            assert machine.longest(text.encode(), 0) == found


def test_secrets_are_found_with_their_places(spark):
    # All of these credentials are made up for the test.
    texts = ["é token = 'abcdef123' x", "token=token:abcdefgh", "k AKIA" + "Z9" * 8 + ",", "0f" * 12, "0f" * 11, None]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = by_id(secret_scan.secret_summary(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i].spans for i in range(6)] == ["assign:2:20", "", "access:2:22", "hex:0:24", "", ""]


def test_notices(docs, empty):
    got = by_id(license_scan.license_summary(docs))
    row = got[9]
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (10, 2, 0, 5)
    assert row.base_labels == "cc-by,reserved" and row.labels == "cc-by,cc-by-nc,reserved"
    assert all(r.n_base == 0 and r.labels == "" for i, r in got.items() if i != 9)
    assert license_scan.license_summary(empty).count() == 0


def test_notices_are_found_at_every_place(spark):
    # Made-up notices with added words, each after 0 to 11 others.
    notices = ["Released by Acme under the MIT license", "released in May by Acme Incorporated under the MIT license"]
    texts = [" ".join(["word"] * n + [x] + ["word"] * 20) for x in notices for n in range(12)]
    texts += ["released under the MIT", "released " + "word " * 9 + "under the MIT license"]
    got = by_id(license_scan.license_summary(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i].labels for i in range(len(texts))] == ["mit"] * 24 + ["", ""]


def test_later_paragraphs_and_long_templates(spark):
    # The warranty paragraphs of the MIT and BSD licenses; the second has over 64 different words.
    paragraphs = [t for t in license_scan.TEMPLATES if "liable" in t.text]
    texts = [f"Some code.\n{t.text.upper()}.\nMore code." for t in paragraphs] + ["the software is provided as is"]
    got = by_id(license_scan.license_summary(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i].labels for i in range(3)] == ["mit", "bsd", ""] and max(len(set(t.text.split())) for t in paragraphs) > 64


def test_quality_statistics(docs, empty):
    got = by_id(quality_rules.quality_verdicts(docs))
    for i, text in enumerate(TEXTS):
        w = words(text)
        windows = [tuple(w[j : j + 3]) for j in range(len(w) - 2)]
        repeated = {j + k for j, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)} if len(w) < 900 else set(range(len(w)))
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert got[i].base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
    assert quality_rules.drop_low_quality(empty).count() == 0


def made_up_texts(letters, n, seed):
    """Texts of 80 words each, made up for the tests from pairs of ``letters``."""
    rng = np.random.default_rng(seed)
    pairs = [a + b for a in letters for b in letters[:5]]
    return [" ".join("".join(rng.choice(pairs, 3)) for _ in range(80)) for _ in range(n)]


def test_copies_do_not_set_the_perplexity_limits(spark):
    texts = made_up_texts("aeioustrnlm", 60, 3)
    rows = [(i, t, "en") for i, t in enumerate(texts + texts[:1] * 240)]
    got = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(got) == 300 and not any(r.base_failed for r in got) and all(r.kept for r in got)


@pytest.mark.parametrize("model_bytes", [quality_rules.MODEL_BYTES, 1])
def test_small_languages_have_their_own_limits(spark, monkeypatch, model_bytes):
    monkeypatch.setattr(quality_rules.model_groups, "__defaults__", (model_bytes,))
    rows = [(t, lang) for lang in ("en", "fr", None) for t in made_up_texts("aeioustrnlm", 400, len(lang or ""))]
    rows += [(t, "ru") for t in made_up_texts("аеиострнлвк", 12, 5)] + [(t, "el") for t in made_up_texts("αειοστρνλμκ", 12, 6)]
    rows += [("", "xx")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    got = by_id(quality_rules.quality_verdicts(docs))
    assert len(got) == len(rows) and all(got[i].kept == (text != "") for i, (text, _) in enumerate(rows))


def test_ngram_probabilities_add_up_to_one(spark):
    rng = np.random.default_rng(0)
    contexts = np.unique(rng.integers(0, 256**3, 20))
    keys = (contexts[:, None] * 256 + np.arange(256)).ravel()
    rows = list(zip(["en"] * len(keys), keys.tolist(), rng.integers(1, 9, len(keys)).tolist()))
    fitted = quality_rules.kneser_ney(spark.createDataFrame(rows, "model string, ngram long, n long")).toPandas()
    sums = fitted.groupby(fitted["ngram"] // 256)["chance"].sum()
    assert len(fitted) == len(keys) and len(sums) == 20 and np.allclose(sums, 1, atol=1e-3)


def test_every_script_has_its_own_ngrams(spark, monkeypatch):
    # The texts are made up; the last one has the letters of the first in random order.
    texts = made_up_texts("аеиострнлвк", 200, 5)
    letters = np.random.default_rng(1).permutation(list(texts[0].replace(" ", "")))
    texts.append(" ".join("".join(letters[i : i + 6]) for i in range(0, len(letters), 6)))
    docs = spark.createDataFrame([(i, t, "ru") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    whole = by_id(quality_rules.quality_verdicts(docs))
    assert whole[200].perplexity > 1.05 * max(whole[i].perplexity for i in range(200))
    # A model in several parts gives the same.
    for function in (quality_rules.train_language_models, quality_rules.model_groups):
        monkeypatch.setattr(function, "__defaults__", (1000,))
    parts = by_id(quality_rules.quality_verdicts(docs))
    assert len(parts) == 201 and all(parts[i].perplexity == pytest.approx(r.perplexity) for i, r in whole.items())


def test_texts_full_of_symbols_are_rejected(spark):
    # The texts are made up; a third of them have symbols after each word.
    rows = [(i, t if i % 3 else t.replace(" ", "$$$ "), "en") for i, t in enumerate(made_up_texts("aeioustrnlm", 60, 4))]
    got = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(got) == 60 and all(r.kept == (r.doc_id % 3 > 0) and not r.base_failed for r in got)


def test_many_texts_take_little_memory():
    n = 4_000_000 // len(PROSE)
    batch = pa.RecordBatch.from_pydict({"doc_id": range(n), "text": [PROSE] * n, "lang": ["en"] * n})
    measure = quality_rules._measure({"en": (np.zeros(1, np.uint32), np.zeros(1, np.float32))})
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in measure(iter([batch]))) == n
        assert tracemalloc.get_traced_memory()[1] < 120_000_000
    finally:
        tracemalloc.stop()


def test_mixing_meets_targets(spark, docs, empty):
    tokens = np.array([400.0, 100.0, 100.0, 400.0])
    groups, shares = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])], [np.array([0.6, 0.4]), np.array([0.5, 0.5])]
    drawn = tokens * source_mixing.fit_rates(tokens, groups, shares, 0.5)
    assert np.allclose([drawn[:2].sum(), drawn[[0, 2]].sum()], [300, 250], atol=1)
    rows = source_mixing.sampling_rates(docs).collect()
    assert len(rows) == len(TEXTS) and all(0 < r.rate <= 1 for r in rows)
    assert source_mixing.draw_mixture(empty).count() == 0


def test_many_small_sources_keep_their_own_targets(spark):
    rows = [(i, "w " * 10, "big" if i < 2000 else f"small{i}", "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    rates = {r.source: r.rate for r in source_mixing.sampling_rates(docs).collect()}
    assert len(rates) == 2001 and min(rate for source, rate in rates.items() if source != "big") > 0.99


def test_tables_of_any_size_are_fitted_alike(spark):
    rows = [("a", "en", "note", 500), ("a", "fr", "note", 300), ("b", "en", "note", 90), ("b", "fr", "note", 60), ("", "fr", "note", 0)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    given = ({"lang": {"fr": 0.45}}, 0.9, 0.5)
    small, large = (
        {tuple(r)[:3]: r.rate for r in fit(cells, *given).collect()}
        for fit in (source_mixing.rates_in_memory, source_mixing.rates_in_spark)
    )
    assert len(small) == 5 and small == pytest.approx(large, abs=1e-6)


def test_toxic_words_are_learnt(spark):
    # "grumbog" stands for an insult in this made-up corpus.
    rng = np.random.default_rng(1)
    rows = []
    for i in range(900):
        text = " ".join(f"w{n}" for n in rng.integers(0, 300, 40))
        rows.append((i, text + " grumbog" * (i % 6 == 0), int(i % 6 == 0) if i % 2 else None))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(-1, None)], "doc_id long, text string")
    rows = [(i, t, int("grumbog" in t) if i % 3 else None) for i, t, _ in rows]
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, toxic int")
    labels = labels.unionByName(spark.createDataFrame([(i, 1) for i in range(0, 900, 6)], "doc_id long, toxic int"))
    got = by_id(toxicity.toxicity_report(docs, labels))
    truth = {i: int("grumbog" in t) for i, t, _ in rows} | {-1: 0}
    held = [i for i, r in got.items() if r.held_out]
    assert len(held) > 200 and np.mean([got[i].predicted == truth[i] for i in held]) > 0.98


def test_language_model_beats_word_frequencies(spark, docs, empty):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(f"tok{int(n)}" for n in rng.pareto(0.7, 60) if n < 1e9)) for i in range(300)] + [(900, None)]
    got = by_id(pitman_yor.language_model_report(spark.createDataFrame(rows, "doc_id long, text string")))
    held = [r for r in got.values() if r.held_out]
    # Frequencies take all unseen words as one outcome, the model tells them apart.  Choosing
    # one of ten lengths and each digit at random makes both speak of the same words.
    seen = {w for i, text in rows if not got[i].held_out for w in (text or "").split()}
    choices = sum(1 + len(w.removeprefix("tok")) for r in held for w in (dict(rows)[r.doc_id] or "").split() if w not in seen)
    assert sum(r.score for r in held) > sum(r.base_score for r in held) - choices
    assert got[900].n_tokens == 1 and len({r.train_tokens for r in got.values()}) == 1
    assert pitman_yor.language_model_report(docs).count() == len(TEXTS)
    assert pitman_yor.language_model_report(empty).count() == 0


def test_seating_stays_within_bounds():
    customers = np.array([0, 1, 2, 50, 10_000])
    codes = np.arange(5, dtype=np.uint64)
    tables = pitman_yor.seat(customers, np.full(5, 0.5), 0.5, codes)
    assert (tables <= customers).all() and (tables[1:] >= 1).all() and tables[0] == 0


def test_topics_follow_the_form_of_the_text(spark):
    texts = ["", None, "a | b | c", "x = {1}", "plain words", "é" * 399, "é" * 400, "w " * 2000]
    docs = spark.createDataFrame([(i, t, "web", None) for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string")
    rows = sorted(source_mixing.sampling_rates(docs).collect(), key=lambda r: r.doc_id)
    assert [r.topic for r in rows] == ["note", "note", "table", "markup", "note", "note", "article", "long form"]
    assert [r.n_tokens for r in rows] == [0, 0, 5, 3, 2, 1, 1, 2000]
