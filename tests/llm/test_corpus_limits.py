"""Clashing column names, bounded slices and near duplicates against a comparison of all pairs."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tripflow.llm import bpe, jobs, language_model, mixing, near_duplicates


def test_mixing_ignores_columns_with_names_of_its_own(spark):
    rows = [(i, " ".join(["w"] * (50 + i)), "abc"[i % 3]) for i in range(60)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(2)
    odd = docs.select("*", *(F.lit(1).alias(c) for c in ("row", "size", "parts", "pass", "_tokens", "doc", "tokens")))
    taken = lambda d: sorted((r.doc_id or -1, r.taken) for r in mixing.words_taken(d).collect())
    assert taken(odd) == taken(docs)
    mixed, plain = mixing.mixed_documents(odd), mixing.mixed_documents(docs)
    assert mixed.columns == odd.columns and mixed.where("row = 1 and size = 1 and pass = 1").count() == plain.count() > 0


def test_slices_of_a_batch_give_the_same_ids(spark, monkeypatch):
    texts = [None, "", "one two", "x " * 700, "three", "y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    encoded = lambda: [tuple(r) for r in bpe.encode_texts(docs, jobs.word_vocabulary()).orderBy("doc_id").collect()]
    whole = encoded()
    monkeypatch.setattr(bpe, "IDS_PER_BATCH", 3)
    assert encoded() == whole and [len(r[4]) for r in whole] == [r[1] for r in whole]


def shingles(text):
    words = text.split()
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)] or ([tuple(words)] if words else [])
    seen = {}
    for r in runs:
        seen[r] = seen.get(r, 0) + 1
    return {(r, k) for r, n in seen.items() for k in range(n)}


def test_classes_equal_those_of_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(11)
    word = lambda n: [f"v{x}" for x in draw.integers(0, 3000, n)]
    shared = word(150)
    texts = [" ".join([*shared, *word(60)]) for _ in range(40)]  # alike in a passage only
    for _ in range(6):  # families of edited copies
        base = word(200)
        for k in range(8):
            edited = list(base)
            edited[draw.integers(0, 200)] = f"e{k}"
            texts.append(" ".join(edited))
    texts += ["", "a b", "a b", texts[0]]
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        union = len(sets[i] | sets[j])
        if not union or len(sets[i] & sets[j]) >= 0.8 * union:
            old, new = max(label[i], label[j]), min(label[i], label[j])
            label = [new if x == old else x for x in label]
    monkeypatch.setattr(near_duplicates, "SIGNED_SHINGLES", 1000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == dict(enumerate(label))


def test_near_duplicates_broadcast_no_ids(spark, monkeypatch):
    """However many texts are picked, the driver only gets a bit map; rows that fall on a taken place by chance are left out."""
    monkeypatch.setattr(near_duplicates, "PICKED_PLACES", 1 << 7)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(1000).select("id", (F.col("id") * 2).alias("x"))
        picked = near_duplicates._picked(rows, rows.where("id % 10 = 3").select("id"), "id")
        plan = picked._jdf.queryExecution().sparkPlan().toString()
        joins = [line for line in plan.splitlines() if "Join" in line]
        assert ["Broadcast" in j for j in joins] == [False, True]
        assert sorted(r.id for r in picked.collect()) == list(range(3, 1000, 10))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_language_model_reads_bounded_slices(monkeypatch):
    monkeypatch.setattr(language_model, "SLICE_BYTES", 10)
    texts = ["aaaa", "", "bbbb", "c" * 30, "é", "", "d"]
    slices = [s.column("text").to_pylist() for s in language_model._slices([pa.record_batch({"text": texts}), pa.record_batch({"text": pa.array([], pa.string())})])]
    assert slices == [texts[:3], texts[3:4], texts[4:]]


def test_most_frequent_words_are_picked_before_they_are_sent(spark):
    counts = spark.createDataFrame([(f"w{i:03}".encode(), 1 + 50 // (i + 1)) for i in range(200)], "word binary, c long")
    for n in (1, 7, 60, 500):
        expected = sorted(((-r.c, bytes(r.word)) for r in counts.collect()))[:n]
        assert [(-r.c, bytes(r.word)) for r in language_model.most_frequent(counts, n)] == expected
    assert language_model.most_frequent(counts.limit(0), 5) == []
