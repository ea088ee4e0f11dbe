"""Log-bilinear language model with exact normalisation, and smoothed word counts.

Frequent words are classes of their own; all others share a few classes, within
which a word has its smoothed share of the counts.  A class is predicted from the
class before it by a log-bilinear neural model: the product of a context vector and
a target vector, plus a bias.  It is trained by noise-contrastive estimation on how
often each class follows each other in all training texts, which Spark counts into
a table of bounded size.  One product of the vectors then gives the normalised
log-probabilities of every class after every other.

The word counts stay distributed and are joined to the rare words by key; only the
bounded class table and model are broadcast.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripflow.llm.text import id_and_text
from tripflow.plans.store import ensure_checkpoint_dir

#: Frequent words with a class of their own, and classes that the other words share.
FREQUENT, SHARED = 1_000, 36
#: Most frequent words whose counts every task has at hand; the counts of the others are joined.
AT_HAND = 60_000
#: The end of a text; no word holds a space.
END = b" "
#: Length of the vectors, noise words for each token, and steps of the fit.
DIMENSIONS, NOISE, STEPS = 16, 10, 80
#: Bytes of text that are cut into tokens at a time, unless one text has more, and words that a task counts before it passes them on.
SLICE_BYTES, COUNTED = 1 << 21, 200_000


def is_held_out(doc_id: Column) -> Column:
    """The fifth of all documents that neither counts nor model learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 1


def shared_class(word: bytes) -> int:
    """The class of a word that is not among the frequent ones: by its length and last byte."""
    return FREQUENT + min(len(word), 12) % 12 * 3 + word[-1] % 3


@dataclass(frozen=True)
class LogBilinear:
    """Context and target vectors of every class, and the classes' biases."""

    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        """Normalised natural log-probabilities by (class before, class)."""
        score = self.context @ self.target.T + self.bias
        top = score.max(axis=1, keepdims=True)
        return score - top - np.log(np.exp(score - top).sum(axis=1, keepdims=True))


def fit_log_bilinear(follows: np.ndarray, seed: int = 7, steps: int = STEPS, rate: float = 0.05) -> LogBilinear:
    """Fit on ``follows[a, b]``, how often class b comes after class a.

    Each token is told from ``NOISE`` words drawn by frequency.  As all tokens are
    counted, the gradient is the exact expectation over tokens and noise.
    """
    n, total = len(follows), max(follows.sum(), 1.0)
    share = (follows.sum(axis=0) + 0.5) / (follows.sum() + 0.5 * n)
    rng = np.random.default_rng(seed)
    parts = [rng.normal(0, 0.1, (n, DIMENSIONS)), rng.normal(0, 0.1, (n, DIMENSIONS)), np.log(share)]
    noise = (NOISE * follows.sum(axis=1)[:, None] * share).astype(np.float32)
    follows, share, parts = follows.astype(np.float32), share.astype(np.float32), [p.astype(np.float32) for p in parts]
    # A weak pull towards zero keeps rare pairs from being learnt by heart.
    moments, pull = [(np.zeros_like(p), np.zeros_like(p)) for p in parts], (2.0, 2.0, 0.0)
    for step in range(1, steps + 1):
        context, target, bias = parts
        chance = 1.0 / (1.0 + np.exp(np.clip(np.log(NOISE * share) - context @ target.T - bias, -60, 60)))
        error = follows * (1.0 - chance) - noise * chance
        gradients = (error @ target, error.T @ context, error.sum(axis=0))
        for p, g, (m, v), hold in zip(parts, gradients, moments, pull, strict=True):
            g = (g - hold * p) / total
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-12)
    return LogBilinear(*parts)


def _before(classes: np.ndarray, end: int, starts: np.ndarray) -> np.ndarray:
    """The class before every token; before a text stands an end."""
    before = np.roll(classes, 1)
    before[starts] = end
    return before


class Vocabulary:
    """The words at hand, most frequent first after the end, with their classes and counts."""

    def __init__(self, counted: list[tuple[bytes, int]], ends: int):
        rows = [(END, ends), *counted]
        self.index = {w: i for i, (w, _) in enumerate(rows)}
        self.counts = np.array([c for _, c in rows], dtype=float)
        self.classes = np.array([i if i < FREQUENT else shared_class(w) for i, (w, _) in enumerate(rows)])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """As many texts at a time as have a bounded length together, one at least."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(at, end - at)
            at = end


def _tokens(batch: pa.RecordBatch) -> tuple[list[bytes], np.ndarray]:
    """All tokens of a batch and every text's first place.

    Splitting bytes at ASCII white space and lowering A-Z alone is what bytes do by themselves.
    """
    tokens, starts = [], []
    for text in batch.column("text").cast(pa.binary()).to_pylist():
        starts.append(len(tokens))
        tokens += text.lower().split()
        tokens.append(END)
    return tokens, np.array(starts, dtype=np.int64)


def _places(tokens: list[bytes], words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's place in the vocabulary (-1: none) and class, and where those without a place stand."""
    get = words.index.get
    at = np.array([get(t, -1) for t in tokens], dtype=np.int64)
    rest = np.flatnonzero(at < 0)
    classes = words.classes[at]
    classes[rest] = [shared_class(tokens[i]) for i in rest.tolist()]
    return at, classes, rest


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and its count ``c`` over all ``texts``; every task counts a bounded number of words before the shuffle."""

    def rows(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in _slices(batches):
            seen.update(_tokens(batch)[0])
            if len(seen) >= COUNTED:
                yield rows(seen)
                seen = Counter()
        yield rows(seen)

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("c"))


def most_frequent(counts: DataFrame, n: int) -> list[Row]:
    """The ``n`` words of the highest counts, equal ones by word; no task sends others but those as frequent as the last."""
    least, left = 0, n
    for c, size in sorted(counts.groupBy("c").count().collect(), reverse=True):
        least, left = c, left - size
        if left <= 0:
            break
    return counts.where(F.col("c") >= least).orderBy(F.desc("c"), "word").limit(n).collect()


def count_followers(texts: DataFrame, words: Vocabulary) -> np.ndarray:
    """How often each class follows each other in all ``texts``."""
    n = FREQUENT + SHARED
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(n * n, dtype=np.int64)
        for batch in _slices(batches):
            tokens, starts = _tokens(batch)
            classes = _places(tokens, shared.value)[1]
            seen += np.bincount(_before(classes, 0, starts) * n + classes, minlength=n * n)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], names=["pair", "n"])

    pairs = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    follows = np.zeros(n * n)
    follows[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    return follows.reshape(n, n)


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by smoothed word counts and by the language model.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score``, both log10.  A null or
    empty text is its end alone; repeated rows are scored alike; without training
    texts every word is unknown; an empty table gives an empty result; other
    columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = id_and_text(docs, id_col, text_col).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    training = texts.where(~F.col("held_out"))
    counts = count_words(training).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    ends = counts.where(F.col("word") == END).select("c").first()
    top = most_frequent(counts.where(F.col("word") != END), AT_HAND)
    words = Vocabulary([(bytes(r["word"]), r["c"]) for r in top], ends["c"] if ends else 0)
    follows = count_followers(training, words)
    log_p = (fit_log_bilinear(follows).log_probabilities() / np.log(10.0)).astype(np.float32)
    # Within a shared class, a word has its smoothed share of the class's counts.
    last_byte = F.conv(F.right(F.hex("word"), F.lit(2)), 16, 10).cast("int")
    shared_column = F.lit(FREQUENT) + F.least(F.length("word"), F.lit(12)) % 12 * 3 + last_byte % 3
    distinct_of = np.zeros(len(log_p))
    for r in counts.groupBy(shared_column.alias("class")).count().collect():
        distinct_of[r["class"]] = r["count"]
    norm_of = np.where(np.arange(len(log_p)) < FREQUENT, 0.0, np.log10(follows.sum(axis=0) + 0.5 * (distinct_of + 1)))
    norm, shared = float(np.log10(total + 0.5 * (distinct + 1))), docs.sparkSession.sparkContext.broadcast((words, log_p))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, log_p = shared.value
        logs = np.append(np.log10(words.counts + 0.5), 0.0)
        for batch in _slices(batches):
            tokens, starts = _tokens(batch)
            at, classes, rest = _places(tokens, words)
            model = log_p[_before(classes, 0, starts), classes] - norm_of[classes] + np.where(classes < FREQUENT, 0.0, logs[at])
            known = (at >= 0) & (words.counts[at] > 0)
            cut = np.searchsorted(rest, np.append(starts, len(tokens)))
            left = pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array([tokens[i] for i in rest.tolist()], pa.binary()))
            n_tokens = np.diff(np.append(starts, len(tokens)))
            sums = [np.add.reduceat(x.astype(float), starts) for x in (known, logs[at], model)]
            columns = [pa.array(n_tokens), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]), left]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *columns], names=names)

    names = ["doc_id", "held_out", "n_tokens", "known", "base", "model", "rare"]
    kind = texts.schema["doc_id"].dataType.simpleString()
    partial = texts.mapInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, known long, base double, model double, rare array<binary>"
    ).select(F.monotonically_increasing_id().alias("row"), "*").checkpoint()
    looked_up = (
        partial.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("c") > 0, 1).otherwise(0)).alias("seen"),
            F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("logs"),
        )
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return partial.join(looked_up, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("model") + logs).alias("score"),
    )
