"""Top-k per group with ties, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def top_k_with_ties(df: DataFrame, group: list[str], member: str, value: str, k: int, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Rows whose rank (1 + members of the group with a strictly greater
    ``value``) is at most ``k``, with that rank as ``rank``.

    Each group is first split into ``salt_buckets`` sub-groups by a hash of
    the member; the top k of each sub-group (ties kept) are the only
    candidates, since any member with at most k-1 greater members overall has
    at most k-1 greater members in its sub-group too.  Ranking the candidates
    then gives exact ranks for every row with rank <= k.  No task ever sorts
    more than one sub-group or the candidates of one group.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(F.col(member)), F.lit(salt_buckets)))
    local = Window.partitionBy(*group, "__salt").orderBy(F.col(value).desc())
    candidates = salted.withColumn("__local", F.rank().over(local)).where(F.col("__local") <= k)
    overall = Window.partitionBy(*group).orderBy(F.col(value).desc())
    ranked = candidates.withColumn("rank", F.rank().over(overall)).where(F.col("rank") <= k)
    return ranked.drop("__salt", "__local")
