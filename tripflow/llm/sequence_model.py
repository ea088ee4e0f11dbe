"""A linear-chain conditional random field over word shapes, in numpy."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np

_DIGITS = re.compile(r"[0-9]+")
_LETTERS = re.compile(r"[^\W\d_]+")
#: Punctuation and symbols that don't belong to the word they follow.
CLOSING = ".,;:!?#&*$%"
#: Features of a word: its shape, its neighbours' shapes, the word before it, that with the shape, and the two words before it.
Feature = tuple[str, ...]


def word_shape(word: str) -> str:
    """Digit runs as their length (9 for more), letter runs as ``x``, ``T`` (capitalised) or ``X``, the rest but closing signs as it is.

    A shape of more than 12 signs, as of keys and hashes, is just ``long``.
    """
    shape = _LETTERS.sub(lambda m: "X" if m[0].isupper() else "T" if m[0][0].isupper() else "x", word.rstrip(CLOSING))
    shape = _DIGITS.sub(lambda m: f"{min(len(m[0]), 9)}", shape)
    return shape if len(shape) <= 12 else "long"


def _parts(word: str) -> tuple[str, str]:
    """The shape of a word, and the word without case and punctuation around it; a full stop stays, as it may end a sentence."""
    return word_shape(word), word.strip(",;:()").lower()


def token_features(words: list[str]) -> list[tuple[Feature, ...]]:
    """The features of each word of a sentence."""
    shapes = ["<", *(_parts(w)[0] for w in words), ">"]
    plain = ["<", "<", *(_parts(w)[1] for w in words)]
    return [
        (("s", shapes[i + 1]), ("p", shapes[i]), ("n", shapes[i + 2]), ("w", plain[i + 1]), ("sw", shapes[i + 1], plain[i + 1]), ("ww", plain[i], plain[i + 1]))
        for i in range(len(words))
    ]


#: Stand for the places before and after a sentence; no word holds a space.
_START, _END = ("< ", "< "), ("> ",)


class _Numbers(dict):
    """For each word one number, made of those of its shape and of the plain word; 0 stands for unknown ones."""

    def __init__(self, shapes: dict[str, int], plain: dict[str, int]) -> None:
        self.shapes, self.plain, self.base = shapes, plain, len(plain) + 1

    def __missing__(self, word: str) -> int:
        shape, plain = (word[0], word[0]) if word in ("< ", "> ") else _parts(word)
        number = self[word] = self.shapes.get(shape, 0) * self.base + self.plain.get(plain, 0)
        return number

    def forget(self, most: int = 200_000) -> None:
        """Start anew once many words are known; they are only kept for speed."""
        if len(self) > most:
            self.clear()


@dataclass(frozen=True)
class SequenceModel:
    """Weights of a fitted field; features not seen in training have no weight."""

    labels: tuple[str, ...]
    index: dict[Feature, int]
    emit: np.ndarray
    move: np.ndarray

    @cached_property
    def tables(self) -> tuple[_Numbers, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of words, and the weights that go with (shape, word before), shape before, shape after and the two words before."""
        shapes = {x: i for i, x in enumerate(sorted({f[1] for f in self.index if f[0] in ("s", "p", "n")}), 1)}
        plain = {x: i for i, x in enumerate(sorted({f[-1] for f in self.index if f[0] == "w"} | {f[1] for f in self.index if f[0] == "ww"}), 1)}
        axes = {"s": (shapes,), "p": (shapes,), "n": (shapes,), "w": (plain,), "sw": (shapes, plain), "ww": (plain, plain)}
        weights = {k: np.zeros((*(len(x) + 1 for x in of), len(self.labels)), dtype=np.float32) for k, of in axes.items()}
        for (kind, *values), row in self.index.items():
            weights[kind][tuple(of[v] for of, v in zip(axes[kind], values, strict=True))] = self.emit[row]
        own = weights["sw"] + weights["s"][:, None] + weights["w"]
        return _Numbers(shapes, plain), own, weights["p"], weights["n"], weights["ww"]

    def scores(self, sentences: list[list[str]]) -> np.ndarray:
        """Unary score of every (word, label), sentence after sentence."""
        numbers, own, before, after, pair = self.tables
        numbers.forget()
        lengths = np.array([len(x) for x in sentences])
        marked = chain.from_iterable(chain(_START, words, _END) for words in sentences)
        code = np.fromiter(map(numbers.__getitem__, marked), np.int64, int(lengths.sum()) + 3 * len(lengths))
        shape, word = np.divmod(code, numbers.base)
        at = np.arange(lengths.sum()) + np.repeat(3 * np.arange(len(lengths)) + 2, lengths)
        return own[shape[at], word[at - 1]] + before[shape[at - 1]] + after[shape[at + 1]] + pair[word[at - 2], word[at - 1]]

    def decode(self, sentences: list[list[str]]) -> list[list[str]]:
        """Best label sequence of each sentence: Viterbi over all of them side by side.

        Sentences are ordered by length, so each step runs on those still going on.
        """
        order = sorted(range(len(sentences)), key=lambda i: -len(sentences[i]))
        lengths = np.array([len(sentences[i]) for i in order], dtype=int)
        if not len(lengths) or lengths[0] == 0:
            return [[] for _ in sentences]
        best, start = self.scores([sentences[i] for i in order]), np.cumsum(lengths) - lengths
        move = self.move.astype(np.float32)
        live = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), side="left")
        last = best[start[: live[0]]].T
        for t in range(1, lengths[0]):
            last = last[:, : live[t]]
            top = last[0] + move[0][:, None]
            for k in range(1, len(move)):
                np.maximum(top, last[k] + move[k][:, None], out=top)
            at = start[: live[t]] + t
            last = top + best[at].T
            best[at] = last.T
        label, out = np.zeros(len(order), dtype=np.int64), np.zeros(len(best), dtype=np.int8)
        for t in range(lengths[0] - 1, -1, -1):
            at = start[: live[t]] + t
            paths = best[at]
            paths[: live[t + 1]] += move.T[label[: live[t + 1]]]
            out[at] = label[: live[t]] = paths.argmax(axis=1)
        result: list[list[str]] = [[] for _ in sentences]
        for k, i in enumerate(order):
            own = out[start[k] : start[k] + lengths[k]]
            result[i] = [self.labels[x] for x in own] if own.any() else [self.labels[0]] * len(own)
        return result


def fit_sequence_model(
    table: list[tuple[list[str], list[str]]], steps: int = 120, rate: float = 0.1, l2: float = 1e-4
) -> SequenceModel:
    """Maximum likelihood over a small labelled table of (words, labels), by Adam.

    Sentences are padded to one length, so forward and backward sums of all of
    them are a few array operations per position.
    """
    labels = tuple(sorted({x for _, y in table for x in y}, key=lambda x: (x != "O", x)))
    features = [token_features(w) for w, _ in table]
    index = {f: i for i, f in enumerate(sorted({f for s in features for t in s for f in t}))}
    n, longest, k = len(table), max(len(w) for w, _ in table), len(labels)
    ids = np.full((n, longest, 6), len(index))
    gold, mask = np.zeros((n, longest), dtype=int), np.zeros((n, longest), dtype=bool)
    for i, (sentence, (_, y)) in enumerate(zip(features, table, strict=True)):
        for t, (found, label) in enumerate(zip(sentence, y, strict=True)):
            ids[i, t], gold[i, t], mask[i, t] = [index[f] for f in found], labels.index(label), True
    emit, move = np.zeros((len(index) + 1, k)), np.zeros((k, k))
    moments = [np.zeros_like(p) for p in (emit, move, emit, move)]
    one_hot = np.eye(k)[gold] * mask[..., None]
    pairs = np.einsum("nta,ntb->ab", one_hot[:, :-1], one_hot[:, 1:])
    for step in range(1, steps + 1):
        unary = emit[ids].sum(axis=2) * mask[..., None]
        alpha, beta = np.zeros((n, longest, k)), np.zeros((n, longest, k))
        alpha[:, 0] = unary[:, 0]
        for t in range(1, longest):
            new = np.logaddexp.reduce(alpha[:, t - 1, :, None] + move, axis=1) + unary[:, t]
            alpha[:, t] = np.where(mask[:, t, None], new, alpha[:, t - 1])
        for t in range(longest - 2, -1, -1):
            new = np.logaddexp.reduce(move + (unary[:, t + 1] + beta[:, t + 1])[:, None, :], axis=2)
            beta[:, t] = np.where(mask[:, t + 1, None], new, 0.0)
        total = np.logaddexp.reduce(alpha[:, -1], axis=1)[:, None, None]
        expected = np.exp(alpha + beta - total) * mask[..., None]
        joint = alpha[:, :-1, :, None] + move + (unary[:, 1:] + beta[:, 1:])[:, :, None, :] - total[..., None]
        d_move = pairs - (np.exp(joint) * mask[:, 1:, None, None]).sum(axis=(0, 1))
        d_emit = np.zeros_like(emit)
        np.add.at(d_emit, ids, (one_hot - expected)[:, :, None, :])
        d_emit[-1] = 0.0
        for p, g, m, v in ((emit, d_emit / n - l2 * emit, *moments[::2]), (move, d_move / n - l2 * move, *moments[1::2])):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return SequenceModel(labels, index, emit[:-1], move)
