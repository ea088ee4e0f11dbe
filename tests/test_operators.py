"""Operators that replace a brute-force computation, checked against one."""

from __future__ import annotations

import itertools
import random

from tripflow.operators.dedup import latest_per_key, mark_repeats
from tripflow.operators.graph import connected_components
from tripflow.operators.intervals import overlapping_pairs
from tripflow.operators.topk import top_k_with_ties


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for k in range(400):
        s = rng.randrange(0, 20 * 3600)
        e = s + rng.choice([0, 600, 3600, 7200, 30 * 3600])
        rows.append((rng.choice(["a", "b", "c"]), k, float(s), float(e)))
    rows.append(("a", 1000, 100.0, 200.0))
    rows.append(("a", 1001, 100.0, 200.0))  # same start as 1000
    rows.append(("a", 1002, 200.0, 300.0))  # touches 1000 and 1001
    df = spark.createDataFrame(rows, "g string, k long, s double, e double")
    got = {(r["key_a"], r["key_b"]): r["overlap_seconds"] for r in overlapping_pairs(df, "g", "k", "s", "e").collect()}
    want = {}
    for a, b in itertools.combinations(rows, 2):
        if a[0] == b[0] and a[3] > a[2] and b[3] > b[2]:
            ov = min(a[3], b[3]) - max(a[2], b[2])
            if ov > 0:
                want[(min(a[1], b[1]), max(a[1], b[1]))] = ov
    assert got == want


def test_top_k_with_ties_matches_ranking(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["m1", "m2"]), f"d{i}", float(rng.choice([1, 2, 3, 3, 5, 8, 8, 9]))) for i in range(300)]
    df = spark.createDataFrame(rows, "month string, name string, km double")
    got = {(r["month"], r["name"]): r["rank"] for r in top_k_with_ties(df, ["month"], "name", "km", 3, salt_buckets=7).collect()}
    want = {}
    for month in ("m1", "m2"):
        group = [r for r in rows if r[0] == month]
        for r in group:
            rank = 1 + sum(1 for o in group if o[2] > r[2])
            if rank <= 3:
                want[(month, r[1])] = rank
    assert got == want


def test_connected_components_match_union_find(spark):
    rng = random.Random(4)
    nodes = list(range(1, 120))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(70)] + [(i, i + 1) for i in range(50, 80)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id long"), spark.createDataFrame(edges, "src long, dst long")
    ).collect()
    assert {r["id"]: (r["component"], r["size"]) for r in got} == want


def test_latest_per_key_breaks_ties_on_other_columns(spark):
    df = spark.createDataFrame(
        [(1, 5, "a"), (1, 5, None), (1, 4, "z"), (2, None, "x"), (2, 1, None)], "k long, t long, v string"
    )
    got = sorted(tuple(r) for r in latest_per_key(df, "k", ["t"]).collect())
    assert got == [(1, 5, "a"), (2, 1, None)]


def test_only_rows_that_may_repeat_are_marked(spark):
    df = spark.range(20_000).selectExpr("id", "CASE WHEN id < 6 THEN cast(null AS string) WHEN id < 9 THEN 'x' ELSE cast(id AS string) END AS k")
    marked = {r["id"] for r in mark_repeats(df, ["k"], "again").where("again").collect()}
    assert set(range(9)) <= marked and len(marked) < 20


def test_overlapping_pairs_compute_their_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = spark.sparkContext.parallelize([("a", i, i * 50_000.0, i * 50_000.0 + 100_000.0) for i in range(40)], 2).map(counted)
    pairs = overlapping_pairs(spark.createDataFrame(rows, "g string, k long, s double, e double"), "g", "k", "s", "e")
    assert len(pairs.collect()) == 39 and read.value == 40
