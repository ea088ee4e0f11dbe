"""Byte-pair encoding of whole texts with a public vocabulary file, and back.

The file is a JSON model with word ends: texts are brought to NFC and lower
case, cut into words, and every word's bytes are merged by rank.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tripflow.llm.text import id_and_text

#: A rank above all others: no pair to merge here.
_NONE = 1 << 62
#: Distinct short words, and pieces between spaces, that one Python worker remembers before it starts anew.
CACHED_WORDS = 400_000
#: Token ids that leave a Python worker at a time, unless one text has more.
IDS_PER_BATCH = 500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def merge_by_rank(ids: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Merge the leftmost lowest-ranked adjacent pair until none is left.

    ``ranks`` has the rank of a pair ``left << 20 | right`` and ``merged`` the id
    that a rank makes.  A segment tree over the pairs keeps the minimum of (rank,
    position), so its root is the next merge, and a merge changes three leaves in
    logarithmic time.
    """
    n = len(ids)
    if n < 2:
        return ids
    get, bits = ranks.get, n.bit_length()
    size = 1 << (n - 1).bit_length()
    tree = [_NONE] * (2 * size)
    left = ids[0]
    for i in range(1, n):
        right = ids[i]
        rank = get(left << 20 | right)
        if rank is not None:
            tree[size + i - 1] = rank << bits | i - 1
        left = right
    for k in range(size - 1, 0, -1):
        a, b = tree[2 * k], tree[2 * k + 1]
        tree[k] = a if a < b else b
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    mask = (1 << bits) - 1
    while (root := tree[1]) != _NONE:
        i = root & mask
        j = after[i]
        ids[i] = new = merged[root >> bits]
        ids[j] = -1
        right = after[i] = after[j]
        here = before_key = _NONE
        if right < n:
            before[right] = i
            rank = get(new << 20 | ids[right])
            if rank is not None:
                here = rank << bits | i
        left = before[i]
        if left >= 0:
            rank = get(ids[left] << 20 | new)
            if rank is not None:
                before_key = rank << bits | left
        for at, value in ((j, _NONE), (i, here), (left, before_key)):
            if at < 0 or tree[size + at] == value:
                continue
            at += size
            tree[at] = value
            while at > 1:
                other = tree[at ^ 1]
                if other < value:
                    value = other
                at >>= 1
                if tree[at] == value:
                    break
                tree[at] = value
    return [x for x in ids if x >= 0]


class BpeModel:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, model_json: str):
        spec = json.loads(model_json)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end: str = model.get("end_of_word_suffix") or ""
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        pairs = list(pairs)
        self.ranks = {self.vocab[a] << 20 | self.vocab[b]: i for i, (a, b) in enumerate(pairs)}
        self.merged = [self.vocab[a + b] for a, b in pairs]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocab | self.added).items()}
        self.cut_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.word = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        symbols = byte_symbols()
        self.inner = [self.vocab[s] for s in symbols]
        self.last = [self.vocab[s + self.end] for s in symbols]
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {"": b""}

    def _word(self, word: str) -> bytes:
        """Ids of one word as little-endian 32-bit integers."""
        raw = word.encode()
        ids = [self.inner[b] for b in raw]
        ids[-1] = self.last[raw[-1]]
        return array("I", merge_by_rank(ids, self.ranks, self.merged)).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """Ids of text without a plain space or line feed, which no word crosses."""
        out, words = [], self.words
        for word in self.word.findall(chunk):
            ids = words.get(word)
            if ids is None:
                if len(words) >= CACHED_WORDS:
                    words.clear()
                ids = self._word(word)
                if len(word) <= 64:
                    words[word] = ids
            out.append(ids)
        return b"".join(out)

    def _plain(self, text: str) -> bytes:
        # Letters are lowered one by one: a capital sigma never takes its word-final form.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        out, chunks = [], self.chunks
        for chunk in text.replace("\n", " ").split(" "):
            ids = chunks.get(chunk)
            if ids is None:
                if len(chunks) >= CACHED_WORDS:
                    chunks.clear()
                ids = self._chunk(chunk)
                if len(chunk) <= 64:
                    chunks[chunk] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Token ids; the strings of added tokens in the text become those tokens."""
        out: list[bytes] = []
        for k, part in enumerate(self.cut_added.split(text) if self.cut_added else [text]):
            if k % 2:
                out.append(self.added[part].to_bytes(4, "little"))
            elif part:
                out.append(self._plain(part))
        return np.frombuffer(b"".join(out), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own strings, one space apart; word ends stay visible."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


_models: dict[str, BpeModel] = {}


def _model(digest: str, model_json: str) -> BpeModel:
    """One model per Python worker, so its word cache serves all of the worker's tasks."""
    if digest not in _models:
        _models[digest] = BpeModel(model_json)
    return _models[digest]


def encode_texts(
    docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True
) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (over the ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` (over the decoded text in UTF-8)
    and, unless ``with_ids`` is false, ``ids``.  A null or empty text has no tokens
    and decodes to an empty text; repeated rows repeat; other columns are ignored.

    The vocabulary file (under 2 MB) is read once on the driver and broadcast, so
    executors need no access to its path.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        content = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((hashlib.sha256(content.encode()).hexdigest(), content))

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *(["ids"] if with_ids else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(*shared.value)
        for batch in batches:
            first, rows, kept, size = 0, [], [], 0
            for last, text in enumerate(batch.column("text"), start=1):
                ids = model.encode(text.as_py())
                decoded = hashlib.sha256(model.decode(ids).encode("utf-8")).hexdigest()
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), decoded))
                if with_ids:
                    kept.append(ids)
                    size += len(ids)
                if last == batch.num_rows or size >= IDS_PER_BATCH:
                    n, *digests = zip(*rows, strict=True)
                    columns = [batch.column("doc_id").slice(first, last - first), pa.array(n, pa.int64()), *map(pa.array, digests)]
                    if with_ids:
                        ends = np.cumsum([0, *n]).astype(np.int32)
                        columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept).astype(np.int64))))
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                    first, rows, kept, size = last, [], [], 0

    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return texts.mapInArrow(encode, schema + (", ids array<long>" if with_ids else ""))
