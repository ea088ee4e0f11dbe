"""Overlapping time intervals within a group, as a bucketed range join.

Every interval is keyed by the time buckets it covers and every start by the
bucket it falls in; joining on (group, bucket) and then testing the exact
condition finds each pair whose later-starting interval starts inside the
other.  Work grows with the intervals and their overlaps, not with the square
of a group's size, and a hot (group, bucket) is split by adaptive skew
handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A day: longer than most trips, and a driver starts few trips in it.
BUCKET_SECONDS = 86_400


def overlapping_pairs(
    df: DataFrame, group: str, key: str, start_s: str, end_s: str, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """(group, key_a, key_b, overlap_seconds) for intervals [start, end) of the
    same group that overlap by more than zero time, key_a < key_b.

    ``start_s`` and ``end_s`` are numeric seconds; rows with end <= start are
    ignored.
    """
    iv = df.select(F.col(group).alias("g"), F.col(key).alias("k"), F.col(start_s).alias("s"), F.col(end_s).alias("e")).where(
        F.col("g").isNotNull() & F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("e") > F.col("s"))
    )

    def bucket(c):
        return F.floor(c / F.lit(float(bucket_seconds))).cast("long")

    # Both sides of the join start from this one shuffle, so the intervals are computed once;
    # an inner explode would filter them anew on one side.
    iv = iv.withColumn("b", bucket(F.col("s"))).where("b IS NOT NULL AND k IS NOT NULL").repartition("g", "b")
    covering = iv.select(
        "g",
        F.col("k").alias("k_a"),
        F.col("s").alias("s_a"),
        F.col("e").alias("e_a"),
        F.explode_outer(F.sequence(F.col("b"), bucket(F.col("e")))).alias("b"),
    )
    starting = iv.select("g", F.col("k").alias("k_b"), F.col("s").alias("s_b"), F.col("e").alias("e_b"), "b")
    pairs = covering.join(starting, ["g", "b"]).where(
        (F.col("k_a") != F.col("k_b"))
        & (F.col("s_b") < F.col("e_a"))
        & ((F.col("s_b") > F.col("s_a")) | ((F.col("s_b") == F.col("s_a")) & (F.col("k_a") < F.col("k_b"))))
    )
    overlap = F.least(F.col("e_a"), F.col("e_b")) - F.col("s_b")
    return pairs.where(overlap > 0).select(
        F.col("g").alias(group),
        F.least("k_a", "k_b").alias("key_a"),
        F.greatest("k_a", "k_b").alias("key_b"),
        overlap.cast("double").alias("overlap_seconds"),
    )
