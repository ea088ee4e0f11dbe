"""Small corpora for the operators that compare or combine texts."""

import math
import zlib
from collections import Counter

import numpy as np

import corpus_pipeline
from tripflow.llm import language_model, mixing, near_duplicates, order_minhash
from tripflow.llm.bag_minhash import bag_minhash


def frame(spark, texts, sources=None):
    rows = [(i * 3, t, sources[i] if sources else "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def prose(seed, n):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


def test_bag_minhash_estimates_weighted_jaccard():
    elements, rng = np.arange(60), np.random.default_rng(5)
    a, b = rng.integers(1, 20, 60), rng.integers(1, 20, 60)
    owner = np.repeat([0, 1, 2], 60)
    weights = np.concatenate([a, b, a])
    signs = bag_minhash(owner, np.tile(elements, 3), weights, 3, 20_000)
    true = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signs[0] == signs[1]).mean() - true) < 0.02
    assert (signs[0] == signs[2]).all()


def test_near_duplicate_classes(spark):
    base, other = prose(1, 300), prose(2, 300)
    edited = [base[:k] + ["new"] + base[k + 1 :] for k in (10, 150, 290)]
    texts = [" ".join(t) for t in (base, *edited, other, other[:150] + prose(3, 150))] + [" ".join(other), None, "", "a b", "a  b", "a c"]
    classes = {r.doc_id // 3: r.class_id // 3 for r in near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()}
    assert classes == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 5, 6: 4, 7: 7, 8: 7, 9: 9, 10: 9, 11: 11}
    assert near_duplicates.near_duplicate_classes(frame(spark, ["x"]).limit(0)).count() == 0


def test_near_duplicate_classes_join_copies_of_copies(spark):
    """Each made-up text is an edited copy of an earlier one, so all are linked, most of them not directly."""
    rng, texts = np.random.default_rng(8), [prose(4, 200)]
    while len(texts) < 600:
        copy = list(texts[rng.integers(max(0, len(texts) - 30), len(texts))])
        for at in rng.choice(200, 4, replace=False):
            copy[at] = f"new{len(texts)}x{at}"
        texts.append(copy)
    classes = near_duplicates.near_duplicate_classes(frame(spark, [" ".join(t) for t in texts]))
    assert classes.select("class_id").distinct().count() == 1


def test_near_duplicate_classes_equal_those_of_all_pairs(spark):
    """Made-up texts that share much, on both sides of the threshold, with repeated passages and uneven lengths."""
    rng, texts = np.random.default_rng(12), []
    for family in range(6):
        base = prose(20 + family, 120 << family % 3) + prose(40, 8) * 4
        for _ in range(12):
            copy, edits = list(base), int(rng.integers(0, len(base) // 20))
            for at in rng.choice(len(base), edits, replace=False):
                copy[at] = f"new{rng.integers(1 << 30)}"
            texts.append(copy[: len(copy) - int(rng.integers(0, len(base) // 12))])
    bags = [Counter(zip(*(t[k:] for k in range(5)))) for t in texts]
    wanted = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total() and wanted[i] != wanted[j]:
                low, high = sorted((wanted[i], wanted[j]))
                wanted = [low if x == high else x for x in wanted]
    found = near_duplicates.near_duplicate_classes(frame(spark, [" ".join(t) for t in texts])).collect()
    assert len(set(wanted)) > 10
    assert {r.doc_id // 3: r.class_id // 3 for r in found} == dict(enumerate(wanted))


def test_near_duplicates_compare_few_of_many_loose_copies(spark, monkeypatch):
    """Made-up copies of one text, half of them with too many edits to be near it or each other."""
    rng, base, texts = np.random.default_rng(3), prose(5, 150), []
    for k in range(400):
        copy = list(base)
        for at in rng.choice(150, 1 if k % 2 else 5, replace=False):
            copy[at] = f"new{k}x{at}"
        texts.append(" ".join(copy))
    verified, compared = near_duplicates._verified, []

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_verified", counted)
    classes = {r.doc_id // 3: r.class_id for r in near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()}
    assert len({classes[k] for k in range(1, 400, 2)}) == 1
    assert len(set(classes.values())) > 100
    assert sum(compared) < 5 * len(texts)


def test_pipeline_keeps_unique_texts_with_null_or_repeated_ids(spark):
    texts = [" ".join(prose(k, 60)) for k in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4]), (8, texts[4]), (None, texts[4])]
    docs = spark.createDataFrame([(*r, "s", k) for k, r in enumerate(rows)], f"doc_id long, text string, source string, {corpus_pipeline.ROW} long")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert sorted(r[corpus_pipeline.ROW] for r in kept.collect()) == [0, 1, 2, 3, 5]
    mixed = corpus_pipeline.mixed_sources(spark, kept.withColumn("n_chars", kept[corpus_pipeline.ROW]), "")
    assert sorted(r.text for r in mixed.collect()) == sorted(texts)


def test_mix_meets_targets_and_keeps_the_repeat_limit(spark):
    sizes = [900, 40, 0, 2000, 10, 700, 3000]
    texts = [" ".join(["w"] * n) if n else None for n in sizes]
    docs = frame(spark, texts, ["a", "b", "b", "c", "d", None, "a"])
    rows = mixing.words_taken(docs).collect()
    assert len(rows) == len(sizes) and all(r.taken <= 3 * r.size for r in rows)
    source = dict(zip((i * 3 for i in range(7)), ["a", "b", "b", "c", "d", None, "a"], strict=True))
    taken = Counter()
    for r in rows:
        taken[source[r.doc_id]] += r.taken
    targets = {source[r.doc_id]: r.target for r in rows}
    assert {k: taken[k] for k in targets} == {k: math.floor(t + 1e-9) for k, t in targets.items()}
    assert targets["b"] == 120 and targets["d"] == 30 and math.isclose(sum(targets.values()), sum(sizes))
    again = {(r.doc_id, r.taken) for r in mixing.words_taken(docs).collect()}
    assert again == {(r.doc_id, r.taken) for r in rows}


def test_mixed_documents_hold_the_taken_words(spark):
    docs = frame(spark, [" ".join(prose(k, 400)) for k in range(4)], ["a", "b", "c", "d"])
    taken = {r.doc_id: r.taken for r in mixing.words_taken(docs).collect()}
    held = Counter()
    for r in mixing.mixed_documents(docs.withColumn("n_chars", docs["doc_id"])).collect():
        held[r.doc_id] += len(r.text.split())
        assert r.n_chars == len(r.text)
    assert held == Counter({k: v for k, v in taken.items() if v})


def test_fingerprints_follow_edits(spark):
    texts = [" ".join(prose(k, 400)) for k in range(6)] + [None, "", "a", " ".join(prose(1, 400))]
    rows = {r.doc_id // 3: r for r in order_minhash.fingerprint_edits(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert rows[1].fingerprint == rows[9].fingerprint and rows[6].near_edited == 1.0
    assert all(rows[k].near_edited > rows[k].near_next for k in range(1, 6))
    repeated = frame(spark, ["a b c " * 50, "a b c " * 51])
    first, second = order_minhash.fingerprint_edits(repeated).collect()
    assert first.fingerprint != second.fingerprint


def test_language_scores_equal_plain_counts_and_improve_on_them(spark):
    texts = [None, "", *(" ".join(["red", "fox", "blue", "sky"][(i + k) % 4] for k in range(40)) + f" Rare{i}" for i in range(40))]
    rows = {r.doc_id: r for r in language_model.score_texts(frame(spark, texts)).collect()}
    tokens = {i * 3: (t or "").lower().split() + [" "] for i, t in enumerate(texts)}
    counts = Counter(w for k, ws in tokens.items() if zlib.crc32(str(k).encode()) % 5 != 1 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for k, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws)
        assert math.isclose(rows[k].base_score, base, rel_tol=1e-9)
        assert (rows[k].n_tokens, rows[k].n_known) == (len(ws), sum(w in counts for w in ws))
    held_out = [r for r in rows.values() if r.held_out and r.n_tokens > 10]
    assert held_out and all(r.score > r.base_score for r in held_out)
