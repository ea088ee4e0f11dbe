"""Small frames with odd rows for the operators that work on one text at a time."""

import hashlib
import itertools
import os
import re
import textwrap
from collections import Counter

import numpy as np
import pytest

from tripflow.llm import bpe, licences, personal_data, quality_model, quality_rules
from tripflow.llm.sequence_model import SequenceModel, token_features

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, row long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, texts):
    """Documents with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, None, None, "x", 1) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", "  \n\t", "one", "a b c a b c", "x y\nx y\n\nx y", "# $ 5 é 中文 🙂", "the of and to in " * 30, "w" * 5000, "a b " * 4000]


def brute_statistics(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_rule_statistics_equal_a_plain_count(spark):
    rows = quality_rules.apply_quality_rules(frame(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == brute_statistics(ODD[r.doc_id]), r.doc_id
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, ["x"]).limit(0)
    assert quality_rules.apply_quality_rules(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert licences.scan_licences(none, licences.known_licences(spark)).count() == 0


def test_personal_data_spans_and_masks(spark):
    # The addresses and numbers are made up for this test.
    texts = [None, "", "mail a.b@x.example.org or +1 (020) 555-0100", "4111 1111 1111 1111 and 10.0.0.256, 10.0.0.1", "my SSN: 111-22-3333."]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    assert [rows[i].spans for i in (0, 1)] == ["", ""]
    assert rows[2].spans == "email:5:22,phone:26:43"
    assert rows[3].spans == "card:0:19,ip:36:44"
    assert rows[3].base_sha256 == hashlib.sha256(b"card:0:19,ip:36:44").hexdigest()
    assert rows[4].n_phone == 0 and rows[4].spans == "identity:8:19"
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(frame(spark, texts)).collect()}
    assert masked[0] is None and masked[2] == "mail <email> or <phone>"


def test_sequence_model_finds_each_kind_in_new_sentences():
    # All names, numbers and keys are made up for this test; none is in the training table.
    found = {
        "Please send it to Mr. Robin Made-Up today": ("name", "Robin Made-Up"),
        "date of birth: 12/11/1975": ("birth_date", "12/11/1975"),
        "address: 9 Nowhere Street": ("address", "9 Nowhere Street"),
        "first line\npassword: tr0ub4dor": ("secret", "tr0ub4dor"),
        'api_key = "99ffee88dd77cc66bb55"': ("secret", '"99ffee88dd77cc66bb55"'),
        "call me at 555-0123 today": ("local_phone", "555-0123"),
        "passport no. Z7654321 issued in 2001": ("identity", "Z7654321"),
    }
    spans = personal_data.model_spans(list(found), personal_data.default_model())
    assert [[(k, t[a:b]) for k, a, b in s] for t, s in zip(found, spans, strict=True)] == [[x] for x in found.values()]
    clean = ["The password must be changed every year.", "We address the problem in 2024 with care.", "The name of the game is chess.", "Again Again " * 300, "", "\n\n"]
    assert personal_data.model_spans(clean, personal_data.default_model()) == [[]] * len(clean)


def test_decoding_finds_the_best_of_all_label_sequences():
    rng, labels = np.random.default_rng(3), ("O", "a", "b")
    words = ["x", "Yy", "12", "z9"]
    index = {f: i for i, f in enumerate(sorted({f for s in itertools.product(words, repeat=3) for t in token_features(list(s)) for f in t}))}
    model = SequenceModel(labels, index, rng.normal(size=(len(index), 3)), rng.normal(size=(3, 3)))
    sentences = [[words[k] for k in rng.integers(0, 4, n)] for n in (5, 0, 1, 4, 5, 2)]
    for sentence, decoded in zip(sentences, model.decode(sentences), strict=True):
        unary = [sum((model.emit[index[f]] for f in t if f in index), np.zeros(3)) for t in token_features(sentence)]
        total = lambda path: sum(u[y] for u, y in zip(unary, path)) + sum(model.move[a, b] for a, b in itertools.pairwise(path))
        assert decoded == [labels[y] for y in max(itertools.product(range(3), repeat=len(sentence)), key=total)]


def test_sequence_model_learns_its_table():
    table = personal_data.training_table()
    assert personal_data.default_model().decode([w for w, _ in table]) == [y for _, y in table]


def test_known_licences_match_however_their_lines_break(spark):
    # Copyright statements, also those in a licence's examples, have lines of their own.
    statement = re.compile(r"Copyright (\([cC]\) +[\d<Y]|\[)")
    known = [(r.licence, r.text) for r in licences.known_licences(spark).collect()]
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "CC0-1.0", "MIT", "ISC"} <= {n for n, _ in known}
    texts, names = [], []
    for name, text in known:
        for width in (48, 71, 100):
            lines = ["Copyright (c) 2020 Somebody"]
            for own, part in itertools.groupby(text.splitlines(), lambda x: bool(statement.search(x))):
                lines += part if own else textwrap.wrap(" ".join(part), width, break_long_words=False, break_on_hyphens=False)
            texts.append("\n".join(lines))
            names.append(name)
    isc = next(t for n, t in known if n == "ISC")
    texts.append(" ".join(isc.split()).replace("above copyright notice", "above\ncopyright notice"))
    rows = {r.doc_id: r.document_licence for r in licences.scan_licences(frame(spark, texts), licences.known_licences(spark)).collect()}
    assert [(i, name, rows.get(i)) for i, name in enumerate([*names, "ISC"]) if rows.get(i) != name] == []


def test_known_licences_match_in_other_spellings(spark):
    notice = "LICENCED under the apache licence; version 2.0"
    texts = [notice, f"Copyright 2020 Somebody\n{notice}", f"Some words.\n{notice}\nMore.", None, "", "Licensed under nothing."]
    rows = {r.doc_id: r for r in licences.scan_licences(frame(spark, texts), licences.known_licences(spark)).collect()}
    assert {i: r.document_licence for i, r in rows.items()} == {0: "Apache-2.0", 1: "Apache-2.0", 2: None}
    assert rows[2].line_licences == ["Apache-2.0"]


def test_bpe_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD, "It's DON'T ΑΣ Σ <|endoftext|> 12́ é ...", "<|startoftext|>" * 3]
    rows = {r.doc_id: r for r in bpe.encode_texts(frame(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids and rows[i].n_tokens == len(ids)
        decoded = library.decode(ids, skip_special_tokens=False)
        assert rows[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_classifier_is_accurate_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = quality_model.score_quality(docs, quality_model.fit_quality_model(docs, labels))
    rows = scored.where("held_out").join(labels, "doc_id").where("quality is not null").toPandas()
    assert np.mean(rows["predicted"] == rows["quality"]) > 0.97


@pytest.mark.parametrize("quality", [None, 1])
def test_classifier_without_two_classes_gives_one_score(spark, quality):
    docs = frame(spark, ODD)
    labels = spark.createDataFrame([(i, quality) for i in range(5)], "doc_id long, quality int")
    rows = quality_model.score_quality(docs, quality_model.fit_quality_model(docs, labels)).collect()
    assert len(rows) == len(ODD) and len({r.score for r in rows}) == 1
