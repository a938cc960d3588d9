"""Token alignment against a plain version that encodes every text at once."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lotscope.llm.token_alignment import align_tokens

SCHEMA = "doc_id long, text string, groups string, pair long"
FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts):
    """Per text: numbers of tokens, groups and links, link figures and the groups as text."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}

    def ends(pieces):
        return [sum(map(len, pieces[: i + 1])) for i in range(len(pieces))]

    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            found.append(([], [], [], []))
            continue
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        links = [(a[a_ends.index(e)], b[b_ends.index(e)]) for e in a_ends if e in set(b_ends)]
        groups, low = [], 0
        for e in sorted(set(a_ends) & set(b_ends)):
            groups.append([[i for i, x in zip(ids, at) if low < x <= e] for ids, at in ((a, a_ends), (b, b_ends))])
            low = e
        found.append((a, b, links, groups))
    counts = Counter(link for _, _, links, _ in found for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (
            len(a), len(b), len(groups), len(links),
            sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
            ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups),
        )
        for a, b, links, groups in found
    ]


def made_texts():
    rng = random.Random(7)
    some = [
        "The", "quick", "unbelievable", "don't", "we'll", "ñandú", "été", "日本語", "naïve—word", "12345", "x1y2", "www.example.org/a?b=1",
        "<|endoftext|>", "</s>", "<0x0A>", "🙂", "...", "　", " ", "\n", "\n\n", "\t", "", " ", "  ", "ß", "Привет", "'s", "é",
    ]
    texts = ["".join(rng.choice(some) + rng.choice([" ", " ", "", "\n"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    odd = [None, "", " ", "a", "  lead", "trail  ", "has ▁ inside", "nul \x00 byte", "x" * 3000, "ab, " * 2000, "٣٤٥ and ½²."]
    return texts + odd + texts[:5]


@pytest.mark.parametrize("size", [1 << 16, 40])
def test_alignment_equals_whole_texts(spark, size):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *FILES, size=size).collect()}
    expected = plain_alignment(texts)
    assert len(got) == len(texts)
    for i, row in enumerate(expected):
        assert got[i] == row, texts[i]


def test_missing_and_repeated_ids_and_digests(spark):
    docs = spark.createDataFrame([(None, "one two", "x", 1), (4, "one two", "x", 1), (4, "one two", "x", 1), (4, None, "x", 1)], SCHEMA)
    got = sorted((str(r.doc_id), r.n_a, r.count_sum, r.groups) for r in align_tokens(docs, *FILES, digest=True).collect())
    (_, _, n, _, _, _, groups), *_ = plain_alignment(["one two"])
    text = hashlib.sha256(groups.encode()).hexdigest()
    assert got == [("4", 0, 0, ""), ("4", 2, 3 * n, text), ("4", 2, 3 * n, text), ("None", 2, 3 * n, text)]


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], SCHEMA), *FILES).count() == 0
