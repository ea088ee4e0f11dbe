"""Removal of repeated passages against a plain search, and the suffix array against sorting."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tripflow.llm.repeated_text import LAST_ID, remove_repeated_text
from tripflow.llm.suffix_order import suffix_array


def expected(rows: list[tuple]) -> list[tuple]:
    """The same result by looking up every 50-byte string of every text."""
    texts = [(LAST_ID if i is None else i, i, (t or "").encode()) for i, t in rows]
    first: dict[bytes, int] = {}
    for order, _, text in texts:
        for k in range(len(text) - 49):
            first[text[k : k + 50]] = min(order, first.get(text[k : k + 50], order))
    out = []
    for order, doc_id, text in texts:
        gone = [False] * len(text)
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < order:
                gone[k : k + 50] = [True] * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts() -> list[tuple]:
    """Made-up texts that share passages, with copies, constant runs, nulls and repeated ids."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(12)]
    text = lambda: " ".join(rng.choice(passages)[rng.randint(0, 9) :] if rng.random() < 0.5 else word() for _ in range(rng.randint(1, 12)))
    rows = [(i, text()) for i in range(150)]
    rows += [(200 + i, rows[3][1] + "x" * i) for i in range(60)]
    rows += [(300, "a" * 400), (301, "a" * 60), (302, "ab" * 90), (303, "b" + "ab" * 40), (304, None), (305, ""), (None, rows[7][1])]
    rows += [(7, rows[7][1]), (7, passages[0] * 3), (400, "k" * 49), (401, "k" * 49), (402, " ".join(passages * 20))]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("parts", [1, 7])
def test_removes_what_a_plain_search_finds(spark, parts):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string").repartition(parts)
    found = [tuple(r)[:5] for r in remove_repeated_text(docs).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(found, key=key) == sorted(expected(rows), key=key)


def test_no_documents(spark):
    assert remove_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(1)
    for _ in range(1500):
        symbols = rng.integers(0, int(rng.integers(1, 6)), int(rng.integers(0, 50)))
        listed = symbols.tolist()
        assert suffix_array(symbols).tolist() == sorted(range(len(listed)), key=lambda i: listed[i:])
