"""Alignment of two tokenizers against a plain comparison of all byte ranges."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripflow.llm import tokenizer_alignment
from tripflow.llm.bpe import byte_symbols
from tripflow.llm.pair_index import PairIndex

ODD = [
    None, "", " ", "Hello world", "Hello  world\n\n", "▁x is not spelled", "<|endoftext|> </s> <0x41>", "naïve 中文 🙂\t\x00é",
    "antidisestablishmentarianism " * 3, "x" * 30_000, "the cat sat on the mat " * 4000, "Hello world",
]


def plain_alignment(texts, folder):
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = {s: b for b, s in enumerate(byte_symbols())}
    piece = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
    rows, counts = [], Counter()
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        a_bytes, b_bytes = [bytes(byte_of[c] for c in a_model.id_to_token(i)) for i in a], [piece(i) for i in b]
        whole = b" " + (text or "").encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows.append(([], [], [], []))
            continue
        a_end, b_end = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        links, j = [], 0
        for i, end in enumerate(a_end):
            start = a_end[i - 1] if i else 0
            while j and b_end[j - 1] > start:
                j -= 1
            while (b_end[j - 1] if j else 0) < end:
                if b_end[j] > start:
                    links.append((a[i], b[j]))
                j += 1
                if j == len(b):
                    break
            j = min(j, len(b) - 1)
        groups, i0, j0 = [], 0, 0
        for end in sorted(set(a_end) & set(b_end)):
            i1, j1 = a_end.index(end, i0) + 1, b_end.index(end, j0) + 1
            groups.append(",".join(map(str, a[i0:i1])) + "|" + ",".join(map(str, b[j0:j1])))
            i0, j0 = i1, j1
        counts.update(links)
        rows.append((a, b, links, groups))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for a, b, links, groups in rows:
        yield (
            len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("max_pairs", [tokenizer_alignment.MAX_PAIRS, 40], ids=["one pass", "several passes"])
def test_alignment_equals_a_plain_one(spark, monkeypatch, max_pairs):
    monkeypatch.setattr(tokenizer_alignment, "MAX_PAIRS", max_pairs)
    texts = ODD if max_pairs > 100 else [t for t in ODD if len(t or "") < 1000]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, n_a string")
    files = tokenizer_alignment.vocabulary_files()
    rows = sorted(map(tuple, tokenizer_alignment.align_tokenizers(docs.repartition(3), *files).collect()))
    assert rows == [(i, *r) for i, r in enumerate(plain_alignment(texts, os.path.dirname(files[0])))]
    assert tokenizer_alignment.align_tokenizers(docs.limit(0), *files).count() == 0


def test_pair_index_is_minimal_perfect_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 36, 50_000))
    index = PairIndex(keys)
    assert sorted(index.slots(keys).tolist()) == list(range(len(keys)))
    strange = np.setdiff1d(keys + 1, keys)
    assert (index.slots(strange) == -1).all()
