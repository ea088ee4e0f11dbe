"""Ranked search against a plain scoring of every document."""

import math
import re

import numpy as np

from tripflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, top=50):
    terms = [plain_terms(t) for _, t in docs]
    n_docs, all_terms = sum(1 for t in terms if t), sum(map(len, terms))
    out = []
    for item, text in items:
        scores = []
        for (doc_id, _), words in zip(docs, terms, strict=True):
            score = 0
            for t in set(plain_terms(text)):
                tf, df = words.count(t), sum(t in w for w in terms)
                if tf:
                    m = 100 - 50 + 50 * len(words) * n_docs // all_terms
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (1000000000 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, i + 1, s[3], -s[0]) for i, s in enumerate(sorted(scores)[:top])]
    return out


def found(spark, docs, items):
    # A column whose name clashes with one of the result.
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted((tuple(r) for r in lexical_search.rank_documents(docs.repartition(3), items).collect()), key=repr)


def test_ranking_equals_a_plain_one(spark):
    draw = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words[min(59, int(x))] for x in draw.exponential(9, draw.integers(1, 60))) for _ in range(300)]
    odd = [None, "", "?!", "W1 w1, É é 中文", "w1_w2-W3", "w0 " * 20_000, texts[0], texts[0]]
    docs = [(i, t) for i, t in enumerate(texts + odd)] + [(None, "w1 w40"), (7, "w1 w40")]
    items = [(1, "w0 W1 w2 w0"), (2, "w40 w41 É 中文"), (3, None), (4, "unknown"), (5, "w1"), (None, "w3 w30 w50")]
    assert found(spark, docs, items) == sorted(plain_ranking(docs, items), key=repr)


def test_lists_that_cannot_reach_are_only_completed():
    common, rare = np.arange(1000), np.array([3, 500])
    lists = [(common, np.full(1000, 2)), (rare, np.array([9, 7])), (common[::2], np.full(500, 3))]
    docs, scores = lexical_search._search(lists, 1000, 12)
    assert docs.tolist() == [500] and scores.tolist() == [12]


def test_empty_tables(spark):
    assert found(spark, [(1, "a")], []) == [] and found(spark, [], [(1, "a")]) == []
