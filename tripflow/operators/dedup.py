"""Rows that repeat others, and keeping one row per key: the latest version, ties broken deterministically.

Implemented as a grouped ``max`` over a struct whose first fields are the
ordering, which Spark aggregates partially on the map side.  A key holding a
large share of the rows is therefore reduced before the shuffle, unlike a
window that would sort all of that key's rows in one task.

Most rows of an export have a key of their own.  Hashes of the keys tell which
rows may not, so that the others need not be shuffled or sorted whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Masks of 64 cells each that hashes fall into; bounds what is broadcast.
MASKS = 1 << 19


def mark_repeats(df: DataFrame, columns: Sequence[str], mark: str) -> DataFrame:
    """Add ``mark``: true for all rows that equal another one in ``columns`` (null equal to null), and for a few more.

    Only hashes are shuffled for it.  ``df`` is read twice, so it should be a table
    or cheap to derive from one.
    """
    again = df.select(F.xxhash64(*columns).alias("h")).groupBy("h").count().where("count > 1")
    masks = again.groupBy(F.expr(f"pmod(h >> 6, {MASKS})").alias("__mask")).agg(F.expr("bit_or(1L << cast(h & 63 AS int))").alias("__cells"))
    rows = df.withColumn("__hash", F.xxhash64(*columns))
    rows = rows.join(F.broadcast(masks), F.expr(f"pmod(__hash >> 6, {MASKS})") == F.col("__mask"), "left")
    return rows.select(*df.columns, F.expr("coalesce((__cells >> cast(__hash & 63 AS int)) & 1, 0) = 1").alias(mark))


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` and then every other
    column in table order; nulls sort first, so they lose ties.

    Rows identical in all columns are interchangeable, so the result is fully
    determined by the input rows.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in [*order, *rest]])
    return df.groupBy(key).agg(F.max(packed).alias("__latest")).select(key, *[f"__latest.{c}" for c in [*order, *rest]]).select(*df.columns)
