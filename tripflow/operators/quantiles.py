"""Exact, interpolated quantiles by distributed rank selection.

Spark's exact ``percentile`` merges a map of every distinct value in one task,
which does not scale for a key-like column.  Here each pass counts the values
of the column that fall in the range still holding a wanted rank, split into
equal-width buckets; only bucket counts reach the driver.  The range shrinks by
the bucket count every pass, and once it holds few values they are fetched and
ranked directly.  A quantile at p is interpolated linearly between the order
statistics at floor(p*(n-1)) and the next one, the usual definition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
DISTINCT_LIMIT = 100_000  # distinct values up to which one grouped pass resolves ranks
FETCH_LIMIT = 20_000  # values of one range fetched to the driver at most


@dataclass(eq=False)
class _Range:
    rid: int
    column: str
    lo: float
    hi: float
    below: int  # number of values of the column ordered before this range
    count: int  # number of values inside the range
    ranks: set[int] = field(default_factory=set)  # absolute 0-based ranks wanted


def _non_null(col: str):
    c = F.col(col).cast("double")
    return c.isNotNull() & ~F.isnan(c)


def column_stats(df: DataFrame, columns: list[str]) -> dict[str, dict]:
    """Count, min and max of the non-null (non-NaN) values of each column, one pass."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.when(_non_null(c), F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
            F.approx_count_distinct(v).alias(f"d{i}"),
        ]
    row = df.agg(*aggs).collect()[0]
    return {
        c: {"n": row[f"n{i}"], "min": row[f"lo{i}"], "max": row[f"hi{i}"], "distinct": row[f"d{i}"]}
        for i, c in enumerate(columns)
    }


def _resolve_by_value_counts(df: DataFrame, wanted: dict[str, set[int]], found) -> bool:
    """Resolve ranks from (value, count) pairs in one grouped pass.

    Only used when the columns hold few distinct values; returns False, having
    fetched at most ``DISTINCT_LIMIT + 1`` pairs, if they turn out to hold more.
    """
    counts = _value_counts(df, list(wanted))
    if counts is None:
        return False
    for c, ranks in wanted.items():
        cum = 0
        todo = sorted(ranks)
        for v, n in counts[c]:
            while todo and todo[0] < cum + n:
                found[c][todo.pop(0)] = v
            cum += n
    return True


def order_statistics(df: DataFrame, wanted: dict[str, set[int]], stats: dict[str, dict]) -> dict[str, dict[int, float]]:
    """Values at the given 0-based ranks of each column's sorted non-null values."""
    found: dict[str, dict[int, float]] = {c: {} for c in wanted}
    few = {
        c: ranks
        for c, ranks in wanted.items()
        if ranks and stats[c]["n"] and stats[c].get("distinct") is not None and stats[c]["distinct"] <= DISTINCT_LIMIT // 2
    }
    if few and _resolve_by_value_counts(df, few, found):
        wanted = {c: r for c, r in wanted.items() if c not in few}
    active: list[_Range] = []
    for c, ranks in wanted.items():
        st = stats[c]
        if not ranks or not st["n"]:
            continue
        if st["min"] == st["max"]:
            for k in ranks:
                found[c][k] = st["min"]
            continue
        active.append(_Range(len(active), c, st["min"], st["max"], 0, st["n"], set(ranks)))

    while active:
        fetch = [r for r in active if r.count <= FETCH_LIMIT]
        split = [r for r in active if r not in fetch]
        next_active: list[_Range] = []
        if fetch:
            _resolve_by_fetch(df, fetch, found)
        if split:
            for r, groups in _bucket_counts(df, split).items():
                next_active += _refine(r, groups, found)
        for i, r in enumerate(next_active):
            r.rid = i
        active = next_active
    return found


def _in_range(r: _Range):
    c = F.col(r.column).cast("double")
    return _non_null(r.column) & (c >= F.lit(r.lo)) & (c <= F.lit(r.hi))


def _bucket_counts(df: DataFrame, ranges: list[_Range]) -> dict[int, list]:
    entries = []
    for r in ranges:
        c = F.col(r.column).cast("double")
        width = (r.hi - r.lo) / BUCKETS
        bucket = F.least(F.floor((c - F.lit(r.lo)) / F.lit(width)).cast("int"), F.lit(BUCKETS - 1))
        entries.append(F.when(_in_range(r), F.struct(F.lit(r.rid).alias("rid"), bucket.alias("b"), c.alias("v"))))
    hits = df.select(F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("h"))
    rows = (
        hits.groupBy("h.rid", "h.b")
        .agg(F.count("*").alias("n"), F.min("h.v").alias("lo"), F.max("h.v").alias("hi"))
        .collect()
    )
    out: dict[int, list] = {r.rid: [] for r in ranges}
    for row in rows:
        out[row["rid"]].append((row["b"], row["n"], row["lo"], row["hi"]))
    return {r: sorted(out[r.rid]) for r in ranges}


def _refine(r: _Range, groups: list, found) -> list[_Range]:
    children: dict[int, _Range] = {}
    cum = r.below
    for b, n, lo, hi in groups:
        for k in list(r.ranks):
            if cum <= k < cum + n:
                if lo == hi:
                    found[r.column][k] = lo
                else:
                    child = children.get(b)
                    if child is None:
                        child = _Range(-1, r.column, lo, hi, cum, n)
                        children[b] = child
                    child.ranks.add(k)
        cum += n
    return list(children.values())


def _resolve_by_fetch(df: DataFrame, ranges: list[_Range], found) -> None:
    entries = [
        F.when(_in_range(r), F.struct(F.lit(r.rid).alias("rid"), F.col(r.column).cast("double").alias("v")))
        for r in ranges
    ]
    rows = df.select(F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("h")).select("h.*").collect()
    by_rid: dict[int, list[float]] = {r.rid: [] for r in ranges}
    for row in rows:
        by_rid[row["rid"]].append(row["v"])
    for r in ranges:
        values = sorted(by_rid[r.rid])
        for k in r.ranks:
            found[r.column][k] = values[k - r.below]


def interpolated(values_at: dict[int, float], n: int, p: float) -> float | None:
    if not n:
        return None
    pos = p * (n - 1)
    k = math.floor(pos)
    frac = pos - k
    lo = values_at[k]
    if frac == 0:
        return lo
    hi = values_at[k + 1]
    return lo + (hi - lo) * frac


def _value_counts(df: DataFrame, columns: list[str]) -> dict[str, list] | None:
    """Sorted (value, count) pairs per column, or None when there are more than
    ``DISTINCT_LIMIT`` pairs in all (then at most that many plus one were fetched).

    Each column is grouped on its own plain double key (a fast hash aggregate
    reading one column) and the small results are unioned.
    """
    parts = [
        df.select(F.col(c).cast("double").alias("v"))
        .where(F.col("v").isNotNull() & ~F.isnan(F.col("v")))
        .groupBy("v")
        .agg(F.count("*").alias("n"))
        .select(F.lit(c).alias("c"), "v", "n")
        for c in columns
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    pairs = union.limit(DISTINCT_LIMIT + 1).collect()
    if len(pairs) > DISTINCT_LIMIT:
        return None
    out: dict[str, list] = {c: [] for c in columns}
    for p in pairs:
        out[p["c"]].append((p["v"], p["n"]))
    return {c: sorted(v) for c, v in out.items()}


def _quantiles_from_counts(counts: list, probs: list[float]) -> list:
    n = sum(k for _, k in counts)
    if not n:
        return [None for _ in probs]
    wanted = set()
    for p in probs:
        pos = p * (n - 1)
        k = math.floor(pos)
        wanted.add(k)
        if pos - k > 0:
            wanted.add(k + 1)
    found: dict[int, float] = {}
    cum = 0
    todo = sorted(wanted)
    for v, k in counts:
        while todo and todo[0] < cum + k:
            found[todo.pop(0)] = v
        cum += k
    return [interpolated(found, n, p) for p in probs]


def exact_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], stats: dict | None = None, few_values: bool = False
) -> dict[str, list]:
    """Interpolated quantiles at ``probs`` of each column; None for an empty column.

    ``few_values`` says the columns are expected to hold few distinct values
    (ids of a dimension, say): then one grouped pass of (value, count) pairs
    answers directly, falling back to rank selection if they turn out many.
    """
    if few_values and stats is None:
        counts = _value_counts(df, columns)
        if counts is not None:
            return {c: _quantiles_from_counts(counts[c], probs) for c in columns}
    stats = stats or column_stats(df, columns)
    wanted: dict[str, set[int]] = {}
    for c in columns:
        n = stats[c]["n"]
        ranks: set[int] = set()
        if n:
            for p in probs:
                pos = p * (n - 1)
                k = math.floor(pos)
                ranks.add(k)
                if pos - k > 0:
                    ranks.add(k + 1)
        wanted[c] = ranks
    found = order_statistics(df, wanted, stats)
    return {c: [interpolated(found[c], stats[c]["n"], p) for p in probs] for c in columns}
