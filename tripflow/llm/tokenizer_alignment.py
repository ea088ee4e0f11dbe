"""Alignment of two tokenizers over the same texts, and how often their tokens meet.

Both tokenizers cut a text's bytes; between two neighbouring cuts of either lies exactly
one token of each, which are linked there.  A first pass finds the distinct linked
pairs and counts their links; a minimal perfect hash gives every pair a slot, and the
counts are summed as dense vectors over these slots, in a tree.  A second pass aligns the
documents again and looks the counts up.

No token of either vocabulary reaches from a visible character over a space, so texts
are cut there into segments, and each distinct segment is aligned once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.bpe import byte_symbols
from tripflow.llm.pair_index import PairIndex
from tripflow.llm.text import id_and_text
from tripflow.plans.store import ensure_checkpoint_dir

#: How the byte vocabulary cuts text into pieces before it merges bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A segment: a space, then text up to the next space that follows a visible character.
SEGMENT = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")
#: White space to Python, but visible to the byte vocabulary: a text with one is a single segment.
ODD_SPACES = re.compile("[\x1c-\x1f]")
#: The piece vocabulary's sign for a space; a text that holds it is not spelled.
SPACE_MARK = "▁"
NOT_PLAIN = re.compile(rf"[\x1c-\x1f{SPACE_MARK}]|\s\Z")
#: Characters of text aligned at a time, unless one text is longer.
SLICE_CHARS = 8_000_000
#: Pairs whose index and counts every task holds at a time; more are looked up in several passes.
MAX_PAIRS = 2_000_000
#: Bits of a pair's number that hold the second token.
B_BITS = 20


class Tokenizers:
    """A byte-level vocabulary (JSON) and a piece vocabulary (sentencepiece), with the bytes of their tokens."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        model = json.loads(byte_vocabulary)["model"]
        byte_of = {s: b for b, s in enumerate(byte_symbols())}
        tokens = {bytes(byte_of[c] for c in t): i for t, i in model["vocab"].items() if all(c in byte_of for c in t)}
        # Merged tokens are numbered in the order of their merges, so a number is also a rank.
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary does not number its tokens by rank")
        made = {*merged, *(tokens[bytes([b])] for b in range(256))}
        ranks = {t: i for t, i in tokens.items() if i in made}
        self.a = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        n = self.b.get_piece_size()
        pieces = [self.b.id_to_piece(i) for i in range(n)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)]
        if any(re.search(r"\S ", p.decode("utf-8", "ignore")) for p in self.b_bytes):
            raise ValueError("a piece reaches over a space")
        self.space = self.b.piece_to_id(SPACE_MARK)
        self.a_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_size[list(ranks.values())] = [len(t) for t in ranks]
        self.b_size = np.array([len(p) for p in self.b_bytes])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a text that starts with a space; none if the joined pieces are not the text."""
        # The piece vocabulary puts a space before a text that is not empty.
        b = self.b.encode(text[1:]) or [self.space]
        if b"".join(map(self.b_bytes.__getitem__, b)) != text.encode():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return self.a.encode_to_numpy(text).astype(np.int64), np.array(b, np.int64)

    def encode_all(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all segments in order, and how many each has: first of the byte vocabulary, then of the pieces.

        Plain segments must come first.  The byte vocabulary reads them as one text.
        """
        plain = next((k for k, s in enumerate(segments) if not is_plain(s)), len(segments))
        text = "".join(segments[:plain])
        b = self.b.encode([s[1:] for s in segments[:plain]], num_threads=1)
        b_ids, b_count = np.fromiter(chain.from_iterable(b), np.int64), np.array(list(map(len, b)), np.int64)
        if b"".join(map(self.b_bytes.__getitem__, b_ids.tolist())) == text.encode():
            a_ids = self.a.encode_to_numpy(text).astype(np.int64)
            ends = np.cumsum([len(s.encode()) for s in segments[:plain]])
            a_count = np.diff(np.searchsorted(np.cumsum(self.a_size[a_ids]), ends, "right"), prepend=0)
        else:
            plain, a_ids, a_count, b_ids, b_count = 0, *(np.zeros(0, np.int64),) * 4
        rest = [self.encode(s) for s in segments[plain:]]
        size = lambda side: np.array([len(r[side]) for r in rest], np.int64)
        return (
            np.concatenate([a_ids, *(r[0] for r in rest)]), np.concatenate([a_count, size(0)]),
            np.concatenate([b_ids, *(r[1] for r in rest)]), np.concatenate([b_count, size(1)]),
        )


def is_plain(segment: str) -> bool:
    """Whether a segment ends visibly and has no character that the vocabularies take for something else."""
    return not NOT_PLAIN.search(segment)


@lru_cache(maxsize=1)
def _tokenizers(byte_vocabulary: str, piece_model: bytes) -> Tokenizers:
    """One pair per Python worker."""
    return Tokenizers(byte_vocabulary, piece_model)


@dataclass(frozen=True)
class Aligned:
    """Tokens and links of some segments, in order; ``_text`` arrays say where each segment's begin, with the end at last."""

    a: np.ndarray
    b: np.ndarray
    a_text: np.ndarray
    b_text: np.ndarray
    a_group: np.ndarray  # tokens up to and with each group
    b_group: np.ndarray
    group_text: np.ndarray
    pairs: np.ndarray  # one number for each link
    pair_text: np.ndarray


def align(tokenizers: Tokenizers, segments: list[str]) -> Aligned:
    """Cut the tokens of segments, plain ones first, into groups that end at the same byte, and link those that overlap."""
    a, a_count, b, b_count = tokenizers.encode_all(segments)
    a_text, b_text = np.append(0, np.cumsum(a_count)), np.append(0, np.cumsum(b_count))
    a_end, b_end = np.cumsum(tokenizers.a_size[a]), np.cumsum(tokenizers.b_size[b])
    cut = np.zeros((2, int(a_end[-1]) + 1 if len(a_end) else 1), bool)
    cut[0, a_end] = cut[1, b_end] = True
    ends = np.flatnonzero(cut[0] | cut[1])
    in_a, in_b = cut[0, ends], cut[1, ends]
    # How many tokens end up to each cut; the one that covers the bytes before it comes next after those before.
    a_upto, b_upto = np.cumsum(in_a), np.cumsum(in_b)
    both = in_a & in_b
    pairs = a[a_upto - in_a] << B_BITS | b[b_upto - in_b]
    text_end = np.concatenate([[0], a_end])[a_text]
    return Aligned(
        a, b, a_text, b_text, a_upto[both], b_upto[both],
        np.searchsorted(ends[both], text_end, "right"), pairs, np.searchsorted(ends, text_end, "right"),
    )


def _decimals(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Left-aligned decimal digits of whole numbers, with room for a separator, and their lengths."""
    length = np.searchsorted(10 ** np.arange(1, 8), ids, "right") + 1
    width = int(length.max(initial=1))
    power = 10 ** np.maximum(length[:, None] - 1 - np.arange(width), 0)
    digits = np.zeros((len(ids), width + 1), np.uint8)
    digits[:, :width] = ids[:, None] // power % 10 + ord("0")
    return digits, length


def written_groups(x: Aligned) -> list[bytes]:
    """Per segment its groups as text: ids joined by commas, the sides by ``|``, groups by ``;``."""
    sizes = np.diff(x.a_group, prepend=0), np.diff(x.b_group, prepend=0)
    order = np.empty(len(x.a) + len(x.b), np.int64)
    # In the written order, a group's first tokens follow all tokens of earlier groups.
    a_at = np.arange(len(x.a)) + np.repeat(x.b_group - sizes[1], sizes[0])
    b_at = np.arange(len(x.b)) + np.repeat(x.a_group, sizes[1])
    order[a_at], order[b_at] = x.a, x.b
    mark = np.full(len(order), ord(","), np.uint8)
    mark[x.a_group - 1 + x.b_group - sizes[1]] = ord("|")
    mark[x.a_group + x.b_group - 1] = ord(";")
    digits, length = _decimals(order)
    digits[np.arange(len(order)), length] = mark
    written = digits[np.arange(digits.shape[1]) <= length[:, None]].tobytes()
    place = np.concatenate([[0], np.cumsum(length + 1)])[x.a_text + x.b_text]
    return [written[i : max(i, j - 1)] for i, j in zip(place[:-1], place[1:], strict=True)]


@dataclass(frozen=True)
class Slice:
    """Some neighbouring texts as runs of distinct segments: text ``k`` is ``order[start[k]:start[k + 1]]``."""

    order: np.ndarray
    start: np.ndarray
    aligned: Aligned

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text the sum of a value of its segments."""
        return np.diff(np.concatenate([[0], np.cumsum(values[self.order])])[self.start])


def _slices(tokenizers: Tokenizers, texts: list[str]) -> Iterator[Slice]:
    """Texts in slices of bounded size, so that memory does not grow with a batch.

    Texts that the pieces don't spell have no segments.
    """
    new = lambda: (defaultdict(count().__next__), array("q"), [0], 0)
    known, order, ends, size = new()

    def finish() -> Slice:
        names = sorted(known, key=is_plain, reverse=True)
        place = np.empty(len(names), np.int64)
        place[[known[n] for n in names]] = np.arange(len(names))
        x = align(tokenizers, names)
        ids, start = place[np.array(order, np.int64)], np.array(ends)
        unknown = np.append(0, np.cumsum(np.diff(x.a_text)[ids] == 0))[start]
        spelled = np.diff(unknown) == 0
        kept = np.repeat(spelled, np.diff(start))
        return Slice(ids[kept], np.append(0, np.cumsum(np.diff(start) * spelled)), x)

    for text in texts:
        if text:
            segments = [" " + text] if ODD_SPACES.search(text) else SEGMENT.findall(" " + text)
            order.extend(map(known.__getitem__, segments))
        ends.append(len(order))
        size += len(text)
        if size >= SLICE_CHARS:
            yield finish()
            known, order, ends, size = new()
    if len(ends) > 1:
        yield finish()


def _digests(part: Slice) -> list[str]:
    """Per text the SHA-256 of its written groups; empty for a text without tokens."""
    written, order = written_groups(part.aligned), part.order.tolist()
    runs = zip(part.start[:-1].tolist(), part.start[1:].tolist(), strict=True)
    return [hashlib.sha256(b";".join([written[k] for k in order[i:j]])).hexdigest() if i < j else "" for i, j in runs]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, counts, minlength=len(keys)).astype(np.int64)


def _linked_pairs(texts: DataFrame, load: Callable[[], Tokenizers]) -> DataFrame:
    """``pair`` and its ``links`` in each task."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for part in _slices(load(), batch.column("text").to_pylist()):
                x = part.aligned
                times = np.repeat(np.bincount(part.order, minlength=len(x.a_text) - 1), np.diff(x.pair_text))
                keys, counts = _summed(np.concatenate([keys, x.pairs[times > 0]]), np.concatenate([counts, times[times > 0]]))
            if len(keys) > MAX_PAIRS:
                yield pa.RecordBatch.from_pydict({"pair": keys, "links": counts})
                keys, counts = keys[:0], counts[:0]
        yield pa.RecordBatch.from_pydict({"pair": keys, "links": counts})

    return texts.mapInArrow(find, "pair long, links long")


def _count_table(linked: DataFrame) -> tuple[PairIndex, np.ndarray]:
    """An index of the pairs and the links of each slot, from vectors that tasks sum up in a tree."""
    keys = linked.select("pair").distinct().toArrow().column("pair").to_numpy()
    index = PairIndex(np.sort(keys))
    shared = linked.sparkSession.sparkContext.broadcast(index)

    def vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = np.zeros(len(shared.value.keys), np.int64)
        for batch in batches:
            np.add.at(links, shared.value.slots(batch.column("pair").to_numpy()), batch.column("links").to_numpy())
        yield pa.RecordBatch.from_pydict({"vector": [links.tobytes()]})

    vectors = linked.mapInArrow(vector, "vector binary").rdd.map(lambda row: np.frombuffer(row[0], np.int64))
    return index, vectors.treeAggregate(np.zeros(len(keys), np.int64), np.add, np.add)


def align_tokenizers(
    docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align a byte-level vocabulary (A) with a piece vocabulary (B) over all texts; both are file paths.

    One row per input row: ``doc_id``, its numbers of tokens ``n_a`` and ``n_b``, of groups
    between common cuts and of links (overlapping token pairs), how many links belong to
    the pair that is the most frequent one of their B token in all texts (``n_best``, ties
    included), the sum of their pairs' frequencies (``count_sum``) and a digest of the
    groups.  Null and empty texts, and those that the pieces don't spell exactly, have zeros
    and no digest; repeated rows repeat and count; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    with open(byte_vocabulary, encoding="utf-8") as f, open(piece_model, "rb") as g:
        files = context.broadcast((f.read(), g.read()))
    load = lambda: _tokenizers(*files.value)
    texts = id_and_text(docs, id_col, text_col)
    linked = _linked_pairs(texts, load).checkpoint()
    passes = max(1, -(-linked.select("pair").distinct().count() // MAX_PAIRS))
    if passes > 1:
        # Rows meet again by number, which must not change between the passes.
        texts = texts.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    tables = [_count_table(linked.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == k)) for k in range(passes)]
    best = np.zeros(1 << B_BITS, np.int64)
    for index, links in tables:
        np.maximum.at(best, index.keys & (1 << B_BITS) - 1, links)
    parts = [_looked_up(texts, load, context.broadcast((*table, best)), k == 0) for k, table in enumerate(tables)]
    if passes > 1:
        first, *others = parts
        more = reduce(DataFrame.unionByName, (p.select("row", "n_best", "count_sum") for p in others))
        sums = first.select("row", "n_best", "count_sum").unionByName(more).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
        parts = [first.drop("n_best", "count_sum").join(sums, "row")]
    return parts[0].select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _looked_up(texts: DataFrame, load: Callable[[], Tokenizers], table, with_digest: bool) -> DataFrame:
    """Align once more, and sum up what ``table`` (index, links, best of each B token) says of the links."""
    keep = [c for c in ("doc_id", "row") if c in texts.columns]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, links, best = table.value
        for batch in batches:
            rows = []
            for part in _slices(load(), batch.column("text").to_pylist()):
                x = part.aligned
                slot = index.slots(x.pairs)
                often = np.where(slot >= 0, links[slot], 0) if len(links) else np.zeros(len(slot), np.int64)
                is_best = (often > 0) & (often == best[x.pairs & (1 << B_BITS) - 1])
                of_links = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[x.pair_text])
                numbers = (*map(np.diff, (x.a_text, x.b_text, x.group_text, x.pair_text)), of_links(is_best), of_links(often))
                columns = [pa.array(part.sums(n), pa.int64()) for n in numbers]
                rows.append(pa.RecordBatch.from_arrays([*columns, pa.array(_digests(part) if with_digest else [""] * len(columns[0]))], names=names[len(keep) :]))
            if rows:
                found = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *found.columns], names=names)

    names = [*keep, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kinds = [f"{c} {texts.schema[c].dataType.simpleString()}" for c in keep]
    return texts.mapInArrow(look_up, ", ".join([*kinds, *(f"{n} long" for n in names[len(keep) : -1]), "groups_sha256 string"]))


def vocabulary_files(folder: str | None = None) -> tuple[str, str]:
    """Paths of the byte-level and the piece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
