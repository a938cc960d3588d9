"""The dataset manifest against a plain Python tree."""

from __future__ import annotations

import hashlib
import random

import pytest

from lotscope.llm.manifest import check_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received_text string, path string, size long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in fields))


def hashed_up(nodes, siblings):
    """The root over ``nodes`` (digest, leaf numbers); fills each leaf's list of siblings."""
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for i, (_, below) in enumerate(run):
                for number in below:
                    siblings[number].append(([d for d, _ in run[:i]], [d for d, _ in run[i + 1 :]]))
        nodes = [(digest(*(d for d, _ in run)), [n for _, below in run for n in below]) for run in runs]
    return nodes[0]


def plain_manifest(rows):
    """Per row (leaf, subroot, root, proof digest, folded root), for rows with distinct leaves."""
    leaves = [leaf(r[0], r[3], r[2], r[4], r[1]) for r in rows]
    siblings = [[] for _ in rows]
    tops, subroot = [], {}
    for source in sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = [i for i, r in enumerate(rows) if r[3] == source]
        own.sort(key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaves[i]))
        tops.append(hashed_up([(leaves[i], [i]) for i in own], siblings))
        subroot[source] = tops[-1][0]
    root = hashed_up(tops, siblings)[0]
    out = {}
    for i, r in enumerate(rows):
        folded = leaf(r[0], r[3], r[2], r[4], r[5])
        for before, after in siblings[i]:
            folded = digest(*before, folded, *after)
        proof = digest(*(d for before, after in siblings[i] for d in before + after))
        out[leaves[i]] = (r[0], subroot[r[3]], root, proof, folded, folded == root)
    return out


def made_rows(n):
    rng = random.Random(n)
    sources = ["big", None, "", "é", "a1", "Z"]
    rows = []
    for i in range(n):
        text = rng.choice([None, "", "one\ntwo", "ñ\n" * 5, "x" * 3000]) if i % 7 == 0 else f"text {i}\n"
        source = "big" if i % 10 else rng.choice(sources)
        changed = text and i % 2 and text.replace("\n", "")
        rows.append((i * 3 - 5, text, rng.choice(["en", None]), source, i or None, changed if i % 2 else text, "x", 1))
    return rows


@pytest.mark.parametrize("n", [1, 3, 4, 40, 2500])
def test_manifest_equals_a_plain_tree(spark, n):
    rows = made_rows(n)
    if n == 40:  # missing and repeated ids
        rows += [(None, "no id", "en", "big", 5, "no id", "x", 1), (7, "again", None, "big", 5, "again", "x", 1)]
    got = {r.leaf: r for r in check_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = plain_manifest(rows)
    assert len(got) == len(rows)
    for key, values in expected.items():
        r = got[key]
        assert (r.doc_id, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) == values


def test_equal_rows_are_leaves_of_their_own(spark):
    rows = [(1, "a", "en", "s", 1, "a", "x", 1)] * 4
    got = check_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    top = leaf(1, "s", "en", 1, "a")
    assert {r.root for r in got} == {digest(digest(top, top, top), digest(top))}
    assert len(got) == 4 and all(r.verified for r in got)


def test_empty_table_has_no_rows(spark):
    assert check_texts(spark.createDataFrame([], SCHEMA)).count() == 0
