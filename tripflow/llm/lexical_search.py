"""Ranked lexical search of a set of queries over all documents.

Documents stay where they are: every task indexes its own documents for the terms
of the queries and keeps each query's best.  Short posting lists of a query are
summed term by term into one list of accumulators.  That list and the long ones are
then read document by document: lists that together cannot lift a document into the
best ones only serve to complete the scores of documents that other lists name, and
are skipped in between.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.text import id_and_text

#: Results kept for each query.
TOP = 50
#: Queries whose terms are held in memory at a time; more are searched in several passes.
QUERY_BLOCK = 20_000
#: A list is short if it holds at most this share of a batch's documents.
SHORT_SHARE = 1 / 16
#: Groups into which a query's candidates are split before the last ranking.
RANK_GROUPS = 64
_NO_ID = np.iinfo(np.int64).max

#: Terms are runs of ASCII letters and digits and all characters beyond ASCII; only A-Z lose their case.
_TERM_BYTES = bytes(
    b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)


def terms_of(text: str) -> list[bytes]:
    """All terms of a text in order, in UTF-8."""
    return text.encode().translate(_TERM_BYTES).split()


class Postings:
    """Occurrences of wanted terms in a batch of texts, ordered by term, then document."""

    def __init__(self, texts: list[str], wanted: dict[bytes, int]):
        lengths, found, counts = [], [], []
        for text in texts:
            terms = terms_of(text)
            hits = [t for t in map(wanted.get, terms) if t is not None]
            lengths.append(len(terms))
            counts.append(len(hits))
            found.extend(hits)
        self.lengths = np.array(lengths, dtype=np.int64)
        places = np.array(found, dtype=np.int64) * len(texts) + np.repeat(np.arange(len(texts)), counts)
        places, self.tf = np.unique(places, return_counts=True)
        self.term, self.doc = np.divmod(places, max(1, len(texts)))


def term_weights(n_docs: int, holding: dict[int, int], n_terms: int) -> np.ndarray:
    """Weight of every query term, by the number of documents that hold it."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(n_terms)], dtype=np.int64)


class _Best:
    """The best documents of one query so far: highest score first, then smallest id."""

    def __init__(self) -> None:
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def needed(self) -> int:
        """The least score that can still enter."""
        return max(1, int(self.scores[-1])) if len(self.scores) == TOP else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[:TOP]
        self.ids, self.scores = ids[order], scores[order]


def _search(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a batch that score ``needed`` or more, with their scores; ``lists`` are (documents, scores)."""
    short = [x for x in lists if len(x[0]) <= n_docs * SHORT_SHARE]
    merged = [x for x in lists if len(x[0]) > n_docs * SHORT_SHARE]
    if short:
        docs, at = np.unique(np.concatenate([d for d, _ in short]), return_inverse=True)
        sums = np.zeros(len(docs), np.int64)
        np.add.at(sums, at, np.concatenate([s for _, s in short]))
        merged.append((docs, sums))
    merged.sort(key=lambda x: x[1].max())
    reach = np.cumsum([x[1].max() for x in merged])
    # Lists before this one cannot reach the needed score, even all together.
    first = int(np.searchsorted(reach, needed))
    total = np.zeros(n_docs, np.int64)
    for docs, scores in merged[first:]:
        total[docs] += scores
    found = np.flatnonzero(total)
    for k in reversed(range(first)):
        found = found[total[found] + reach[k] >= needed]
        docs, scores = merged[k]
        at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
        total[found] += np.where(docs[at] == found, scores[at], 0)
    found = found[total[found] >= needed]
    return found, total[found]


def _counts(texts: DataFrame, wanted) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, terms in all of them, and how many documents hold each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, n_docs, n_terms = np.zeros(len(wanted.value), np.int64), 0, 0
        for batch in batches:
            found = Postings(batch.column("text").to_pylist(), wanted.value)
            holding += np.bincount(found.term, minlength=len(holding))
            n_docs, n_terms = n_docs + int((found.lengths > 0).sum()), n_terms + int(found.lengths.sum())
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": np.append(held, [-1, -2]), "n": np.append(holding[held], [n_docs, n_terms])})

    sums = {r["term"]: r["n"] for r in texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return sums.pop(-1, 0), sums.pop(-2, 0), sums


def _rank_block(texts: DataFrame, queries: list[list[bytes]]) -> DataFrame:
    """(query, doc_id, score): the best documents of every task for every query."""
    context = texts.sparkSession.sparkContext
    terms = {t: i for i, t in enumerate(sorted({t for q in queries for t in q}))}
    wanted = context.broadcast(terms)
    n_docs, all_terms, holding = _counts(texts, wanted)
    searched = context.broadcast(([[terms[t] for t in q] for q in queries], term_weights(n_docs, holding, len(terms))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = searched.value
        best = [_Best() for _ in items]
        for batch in batches:
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            found = Postings(batch.column("text").to_pylist(), wanted.value)
            length = 100 - 50 + (50 * found.lengths * n_docs) // max(1, all_terms)
            score = weights[found.term] * ((1_000_000_000 * found.tf) // (1000 * found.tf + 20 * length[found.doc]))
            edges = np.searchsorted(found.term, np.arange(len(weights) + 1))
            for query, top in zip(items, best, strict=True):
                lists = [(found.doc[a:b], score[a:b]) for a, b in ((edges[t], edges[t + 1]) for t in query) if a < b]
                if lists:
                    docs, scores = _search(lists, len(ids), top.needed)
                    top.add(ids[docs], scores)
        sizes = [len(b.ids) for b in best]
        if sum(sizes):
            ids = np.concatenate([b.ids for b in best])
            columns = [np.repeat(np.arange(len(best)), sizes), pa.array(ids, mask=ids == _NO_ID), np.concatenate([b.scores for b in best])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "doc_id", "score"])

    return texts.mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the 50 best documents for every item.

    A document's score sums, over the item's terms that it holds, the term's weight
    (higher for rarer terms) times a share that grows with its occurrences and shrinks
    with the document's length.  Equal scores rank by id, a null id last.  Rows of one
    ``item_id`` are one item with the terms of all; null texts have no terms; an
    item or table without terms gives no rows; repeated documents count each; other
    columns are ignored.
    """
    texts = id_and_text(docs, id_col, text_col)
    rows = items.select(items[item_col].alias("item_id"), F.coalesce(items[text_col], F.lit("")).alias("text"))
    blocks = max(1, -(-rows.count() // QUERY_BLOCK))
    kind = rows.schema["item_id"].dataType.simpleString()
    ranked = None
    for block in range(blocks):
        found: dict[object, set[bytes]] = {}
        for row in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            found.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
        names = docs.sparkSession.createDataFrame(list(enumerate(found)), f"query long, item_id {kind}")
        part = _rank_block(texts, [sorted(q) for q in found.values()]).join(F.broadcast(names), "query")
        ranked = part if ranked is None else ranked.unionByName(part)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(RANK_GROUPS))
    ranked = ranked.select("*", F.row_number().over(Window.partitionBy("item_id", group).orderBy(*order)).alias("rank")).where(F.col("rank") <= TOP)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= TOP)
    return ranked.select("item_id", "rank", "doc_id", "score")
