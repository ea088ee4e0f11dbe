"""Profiling operators against hand-computed values and brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tripflow.operators import profiling
from tripflow.operators.quantiles import exact_quantiles


def test_duplicate_keys_count_null_as_a_value(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,)], "k long")
    row = profiling.duplicate_key_count({"t": df}, "k").collect()[0]
    assert (row["rows"], row["duplicates"]) == (4, 2)


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,), (None,)], "x double")
    r = profiling.describe_numeric(df, ["x"]).collect()[0]
    assert (r["count"], r["mean"], r["min"], r["q25"], r["q50"], r["q75"], r["max"]) == (4, 4.0, 1.0, 1.75, 3.0, 5.25, 9.0)
    assert abs(r["std"] - np.std([1, 2, 4, 9], ddof=1)) < 1e-12


def test_fixed_bins_put_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(float(i),) for i in range(11)], "x double")
    counts = [r["count"] for r in profiling.histogram_fixed(df, ["x"]).orderBy("bin").collect()]
    assert counts == [1] * 9 + [2]


def test_constant_column_gets_one_auto_bin(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "x double")
    rows = profiling.histogram_auto(df, ["x"]).collect()
    assert [(r["bin"], r["bin_lo"], r["bin_hi"], r["count"]) for r in rows] == [(0, 4.5, 5.5, 2)]


def test_bins_match_numpy(spark):
    rng = random.Random(3)
    values = [rng.choice([1.0, 2.0, 3.0, 7.0, 8.5, 20.0]) + rng.random() for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    fixed = [r["count"] for r in profiling.histogram_fixed(df, ["x"]).orderBy("bin").collect()]
    assert fixed == list(np.histogram(values, bins=10)[0])
    auto = [r["count"] for r in profiling.histogram_auto(df, ["x"]).orderBy("bin").collect()]
    q25, q75 = np.quantile(values, [0.25, 0.75])
    n, r = len(values), max(values) - min(values)
    width = min(2 * (q75 - q25) / n ** (1 / 3), r / (np.log2(n) + 1))
    k = int(np.ceil(r / width))
    assert auto == list(np.histogram(values, bins=np.linspace(min(values), max(values), k + 1))[0])


def test_exact_quantiles_against_numpy_both_ways(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1.0, 2.0, None]), rng.random() * 1e9 if rng.random() > 0.2 else None) for _ in range(30000)]
    df = spark.createDataFrame(rows, "few double, many double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    for few in (False, True):
        got = exact_quantiles(df, ["few", "many"], probs, few_values=few)
        for i, c in enumerate(["few", "many"]):
            vals = np.array([r[i] for r in rows if r[i] is not None])
            assert np.allclose(got[c], np.quantile(vals, probs), rtol=0, atol=1e-6)


def test_rank_selection_over_several_passes(spark, monkeypatch):
    import tripflow.operators.quantiles as quantiles

    monkeypatch.setattr(quantiles, "FETCH_LIMIT", 3)
    monkeypatch.setattr(quantiles, "BUCKETS", 4)
    monkeypatch.setattr(quantiles, "DISTINCT_LIMIT", 2)
    rng = random.Random(9)
    values = [float(rng.randrange(0, 500)) + rng.choice([0.0, 0.25]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.3, 0.5, 0.77, 1.0]
    got = exact_quantiles(df, ["x"], probs)["x"]
    assert np.allclose(got, np.quantile(values, probs), rtol=0, atol=1e-9)


def test_null_counts_and_column_info(spark):
    df = spark.createDataFrame([(1, None, ""), (None, 2.0, "NA")], "a long, b double, c string")
    nulls = {r["column_name"]: r["nulls"] for r in profiling.null_counts(df, "s").collect()}
    assert nulls == {"a": 1, "b": 1, "c": 0}
    info = [tuple(r) for r in profiling.column_info(df).collect()]
    assert info == [(0, "a", "bigint", 1), (1, "b", "double", 1), (2, "c", "string", 2)]


def test_preview_orders_nulls_first(spark):
    df = spark.createDataFrame([(2, "b"), (1, None), (1, "a"), (3, "c"), (0, "z"), (5, "q")], "k long, s string")
    got = [tuple(r) for r in profiling.preview(df, ["k", "s"]).collect()]
    assert got == [(0, "z"), (1, None), (1, "a"), (2, "b"), (3, "c")]
    assert profiling.preview(df, ["k", "s"]).select(F.count("*")).collect()[0][0] == 5
