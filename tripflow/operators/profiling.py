"""Profiling operators: null counts, shapes, numeric summaries, histograms.

Every operator makes one or two passes over the table and returns a small
DataFrame; only per-column scalars (never rows) reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.quantiles import column_stats, exact_quantiles

DESCRIBE_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double"
)
HISTOGRAM_SCHEMA = "column_name string, bin int, bin_lo double, bin_hi double, count bigint"


def null_counts(df: DataFrame, stage: str) -> DataFrame:
    """(stage, column_name, nulls) for every column, zero counts included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "nulls").select(
        F.lit(stage).alias("stage"), "column_name", F.col("nulls").cast("long")
    )


def column_info(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type, non_null) for every column."""
    row = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).collect()[0]
    data = [(i, f.name, f.dataType.simpleString(), row[f.name]) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(data, "position int, column_name string, data_type string, non_null bigint")


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows, columns) for each named table."""
    parts = [
        df.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_count(tables: dict[str, DataFrame], key: str) -> DataFrame:
    """(table_name, rows, duplicates): rows minus distinct keys, a null key being a value."""
    parts = [
        df.agg(
            F.count("*").alias("rows"),
            (F.count("*") - F.count_distinct(F.struct(F.col(key)))).alias("duplicates"),
        ).select(F.lit(name).alias("table_name"), "rows", "duplicates")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column."""
    return _describe(df, columns, exact=True)


def describe_numeric_approx(df: DataFrame, columns: list[str], accuracy: int = 100_000) -> DataFrame:
    """As ``describe_numeric`` with quartiles from ``percentile_approx``.

    The rank error is at most count / ``accuracy``; count, mean, std, min and
    max stay exact.  One pass for any table size.
    """
    return _describe(df, columns, exact=False, accuracy=accuracy)


def _describe(df: DataFrame, columns: list[str], exact: bool, accuracy: int = 100_000) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
        if exact:
            aggs.append(F.approx_count_distinct(v).alias(f"d{i}"))
        else:
            aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    row = df.agg(*aggs).collect()[0]
    if exact:
        stats = {
            c: {"n": row[f"n{i}"], "min": row[f"lo{i}"], "max": row[f"hi{i}"], "distinct": row[f"d{i}"]}
            for i, c in enumerate(columns)
        }
        quarts = exact_quantiles(df, columns, [0.25, 0.5, 0.75], stats=stats)
    else:
        quarts = {c: list(row[f"q{i}"] or [None, None, None]) for i, c in enumerate(columns)}
    data = []
    for i, c in enumerate(columns):
        n = row[f"n{i}"]
        std = row[f"std{i}"] if n and n > 1 else None
        if std is not None and math.isnan(std):
            std = None
        data.append((c, n, row[f"mean{i}"], std, row[f"lo{i}"], *quarts[c], row[f"hi{i}"]))
    return df.sparkSession.createDataFrame(data, DESCRIBE_SCHEMA)


def _bin_grid(spark: SparkSession, plans: dict[str, tuple[float, float, int]]) -> DataFrame:
    """(column_name, bin, bin_lo, bin_hi) for every bin, generated by Spark: a
    data-driven bin count can be large, so the grid never passes the driver."""
    grid = None
    for c, (lo, hi, k) in plans.items():
        w = (hi - lo) / k
        b = F.col("id").cast("int")
        part = spark.range(k).select(
            F.lit(c).alias("column_name"),
            b.alias("bin"),
            (F.lit(lo) + b.cast("double") * F.lit(w)).alias("bin_lo"),
            F.when(b == k - 1, F.lit(hi)).otherwise(F.lit(lo) + (b + 1).cast("double") * F.lit(w)).alias("bin_hi"),
        )
        grid = part if grid is None else grid.unionByName(part)
    return grid


def binned_counts(df: DataFrame, plans: dict[str, tuple[float, float, int]]) -> DataFrame:
    """Counts of equal-width bins: ``plans`` maps column -> (lo, hi, bins).

    Bin b holds [lo + b*w, lo + (b+1)*w), the last bin also holds hi; nulls
    are skipped and empty bins are emitted with count 0.
    """
    spark = df.sparkSession
    if not plans:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    entries = []
    for c, (lo, hi, k) in plans.items():
        x = F.col(c).cast("double")
        w = (hi - lo) / k
        guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(w)), F.lit(0)), F.lit(k - 1)).cast("int")
        # Settle values that rounding put on the wrong side of an edge.
        edge_lo = F.lit(lo) + guess.cast("double") * F.lit(w)
        edge_hi = F.lit(lo) + (guess + 1).cast("double") * F.lit(w)
        b = (
            F.when((guess > 0) & (x < edge_lo), guess - 1)
            .when((guess < k - 1) & (x >= edge_hi), guess + 1)
            .otherwise(guess)
        )
        inside = x.isNotNull() & ~F.isnan(x) & (x >= F.lit(lo)) & (x <= F.lit(hi))
        entries.append(F.when(inside, F.struct(F.lit(c).alias("column_name"), b.alias("bin"))))
    hits = df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("h")).select("h.*")
    counts = hits.groupBy("column_name", "bin").agg(F.count("*").alias("count"))
    return _bin_grid(spark, plans).join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "bin_lo", "bin_hi", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def histogram_fixed(df: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins over each column's [min, max] (±0.5 if constant)."""
    stats = column_stats(df, columns)
    plans = {}
    for c in columns:
        st = stats[c]
        if not st["n"]:
            continue
        lo, hi = st["min"], st["max"]
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        plans[c] = (lo, hi, bins)
    return binned_counts(df, plans)


def auto_bin_count(n: int, lo: float, hi: float, q25: float, q75: float) -> int:
    """Bins from the smaller of the Freedman-Diaconis and Sturges widths."""
    r = hi - lo
    sturges = r / (math.log2(n) + 1.0)
    fd = 2.0 * (q75 - q25) * n ** (-1.0 / 3.0)
    width = min(fd, sturges) if fd > 0 else sturges
    return max(1, math.ceil(r / width)) if width > 0 else 1


def histogram_auto(df: DataFrame, columns: list[str]) -> DataFrame:
    """Data-driven equal-width bins per column (nulls skipped)."""
    stats = column_stats(df, columns)
    quarts = exact_quantiles(df, columns, [0.25, 0.75], stats=stats)
    plans = {}
    for c in columns:
        st = stats[c]
        if not st["n"]:
            continue
        lo, hi = st["min"], st["max"]
        if lo == hi:
            plans[c] = (lo - 0.5, hi + 0.5, 1)
            continue
        q25, q75 = quarts[c]
        plans[c] = (lo, hi, auto_bin_count(st["n"], lo, hi, q25, q75))
    return binned_counts(df, plans)


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order`` (ascending, nulls first); a top-k, not a sort."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
