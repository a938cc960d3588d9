"""Near copies in large families, and stages that judge rows instead of ids."""

from __future__ import annotations

import itertools
import random

import pytest

from lotscope.llm import near_dedup
from lotscope.llm.exact_dedup import drop_duplicates
from lotscope.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from lotscope.llm.quality_rules import drop_low_quality
from lotscope.llm.source_mixing import draw_mixture

SCHEMA = "doc_id long, text string, lang string, source string, dropped string"


def shingles(text, width=5):
    words = text.split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def family(n, changes, rng):
    """Texts that each differ from one base text in a few words."""
    base = [f"w{i}" for i in range(100)]
    texts = []
    for i in range(n):
        words = list(base)
        for _ in range(rng.choice(changes)):
            words[rng.randrange(100)] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("few", "block"), [(32, 1024), (2, 16)])
def test_groups_of_a_loose_family_equal_all_pairs(spark, monkeypatch, few, block):
    monkeypatch.setattr(near_dedup, "FEW", few)
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    texts = family(150, [1, 2, 2, 3], random.Random(4))
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(spark.createDataFrame([(i, t, "en", "s", "x") for i, t in enumerate(texts)], SCHEMA)).collect()}
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert len(set(group)) > 5
    assert [got[i] for i in range(len(texts))] == group


def stage_rows(spark):
    rng = random.Random(1)
    prose = [" ".join(rng.choice(["one", "two", "sun", "sea", "old", "new", "by", "far"]) + str(rng.randrange(40)) for _ in range(80)) for _ in range(4)]
    rows = [(1, prose[0]), (2, prose[0]), (2, prose[1]), (2, prose[1] + " end"), (None, prose[2]), (None, prose[2]), (3, None), (4, ""), (5, "x " * 3000), (6, prose[3])]
    return prose, spark.createDataFrame([(i, t, "en", "s", "x") for i, t in rows], SCHEMA)


@pytest.mark.parametrize("stage", [drop_low_quality, drop_duplicates, drop_near_duplicates, draw_mixture])
def test_stages_take_odd_rows_and_empty_tables(spark, stage):
    _, docs = stage_rows(spark)
    kept = stage(docs)
    assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0
    assert stage(docs.limit(0)).count() == 0


def test_texts_under_one_id_are_judged_alone(spark):
    prose, docs = stage_rows(spark)
    kept = lambda df: sorted((r.doc_id, r.text) for r in df.collect() if r.doc_id in (1, 2))
    assert kept(drop_duplicates(docs)) == sorted([(1, prose[0]), (2, prose[1]), (2, prose[1] + " end")])
    near = kept(drop_near_duplicates(docs))
    assert len(near) == 2 and near[0] == (1, prose[0]) and near[1][1].startswith(prose[1])
    assert {t for i, t in kept(drop_low_quality(docs)) if i == 2} >= {prose[1]}
