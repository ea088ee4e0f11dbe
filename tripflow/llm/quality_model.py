"""Learned quality classifier: boosted trees over document statistics.

The statistics are built-in expressions, so texts never leave the JVM; Python
receives a few numbers per document in Arrow batches.  Only the fit is bounded:
it reads at most ``max_rows`` labelled documents, chosen by a hash of their id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from tripflow.llm.quality_rules import STOP_WORDS, SYMBOLS
from tripflow.llm.text import SPACES, chars_of, id_and_text, share, words

#: Labelled documents that a fit reads at most.
MAX_TRAINING_ROWS = 20_000

FEATURES = (
    "log_words",
    "mean_word_chars",
    "distinct_word_share",
    "stop_word_share",
    "symbol_share",
    "exclamation_share",
    "digit_share",
    "sentence_share",
    "words_per_line",
    "distinct_line_share",
)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one double per entry of ``FEATURES``; all 0 for a text without words."""
    text, tokens, lines = F.col("text"), F.col("tokens"), F.col("lines")
    n = F.size(tokens)
    return docs.select(
        "doc_id",
        words(text).alias("tokens"),
        F.filter(F.split(text, "\n", -1), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0).alias("lines"),
        chars_of(text, SYMBOLS).alias("symbols"),
        chars_of(text, "!").alias("exclamations"),
        chars_of(text, "0123456789").alias("digits"),
        chars_of(text, ".").alias("stops"),
    ).select(
        "doc_id",
        F.log1p(n).alias("log_words"),
        share(F.length(F.array_join(tokens, "")), n).alias("mean_word_chars"),
        share(F.size(F.array_distinct(tokens)), n).alias("distinct_word_share"),
        share(F.size(F.filter(tokens, lambda w: w.isin(*STOP_WORDS))), n).alias("stop_word_share"),
        share(F.col("symbols"), n).alias("symbol_share"),
        share(F.col("exclamations"), n).alias("exclamation_share"),
        share(F.col("digits"), n).alias("digit_share"),
        share(F.col("stops"), n).alias("sentence_share"),
        share(n, F.size(lines)).alias("words_per_line"),
        share(F.size(F.array_distinct(lines)), F.size(lines)).alias("distinct_line_share"),
    )


def is_held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels a fit never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS
) -> BoostedTrees:
    """Fit on the labelled documents outside the held-out third.

    Null ids and labels are skipped.  With no usable row, or one class only, the
    model scores every document with the smoothed class share.
    """
    sample = (
        labels.select(F.col("doc_id"), F.col(label_col).cast("double").alias("label"))
        .where(F.col("label").isNotNull() & ~is_held_out(F.col("doc_id")))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    chosen = id_and_text(docs).join(F.broadcast(sample), "doc_id")
    rows = document_statistics(chosen).join(F.broadcast(sample), "doc_id").select("doc_id", "label", *FEATURES)
    table = rows.toPandas().sort_values(["doc_id", "label", *FEATURES]).to_numpy(dtype=float)
    return fit_boosted_trees(table[:, 2:], (table[:, 1] > 0).astype(float))


def _score(model: BoostedTrees) -> Callable[..., Column]:
    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series(model.predict(np.column_stack([c.to_numpy(dtype=float) for c in columns])))

    return score


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every input row.

    Null and empty texts get the score of a text without words; repeated rows
    are scored alike; other input columns are ignored.
    """
    scored = document_statistics(id_and_text(docs)).select("doc_id", _score(model)(*FEATURES).alias("score"))
    return scored.select(
        "doc_id",
        F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, model: BoostedTrees, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score ``threshold`` or more; no shuffle."""
    row = docs.select(F.struct(*docs.columns).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return document_statistics(row).where(_score(model)(*FEATURES) >= threshold).select("doc_id.*")
