"""Exact interpolated quartiles of very many groups at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values that share a bin, the largest piece of a group that one task ranks.
BIN_WIDTH = 100


def quartiles_by_group(df: DataFrame, group: list[str], value: str, bin_width: int = BIN_WIDTH) -> DataFrame:
    """Per group ``q25``, ``q50`` and ``q75`` of a whole-number column, times four, so that they are whole as well.

    Interpolated linearly at p * (count - 1).  Equal values are counted before
    they are shuffled; then bins of a group are summed up, and values are ranked
    inside their bin.  A group with a large share of all rows is therefore never
    sorted in one task.  Groups and values must not be null.
    """
    counts = df.groupBy(*group, value).agg(F.count("*").alias("n")).withColumn("bin", F.floor(F.col(value) / bin_width))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        counts.groupBy(*group, "bin")
        .agg(F.sum("n").alias("n"))
        .select(*group, "bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("below"), F.sum("n").over(whole).alias("total"))
    )
    inside = Window.partitionBy(*group, "bin").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(bins, [*group, "bin"]).withColumn("end", F.col("below") + F.sum("n").over(inside))

    def at(rank):
        """The value at a rank counted from 0."""
        return F.max(F.when((rank >= F.col("end") - F.col("n")) & (rank < F.col("end")), F.col(value)))

    found = []
    for k in (1, 2, 3):
        place = (F.col("total") - 1) * k
        low = F.floor(place / 4)
        found += [at(low).alias(f"low{k}"), at(low + 1).alias(f"high{k}"), F.max(place % 4).alias(f"part{k}")]
    quartile = lambda k: 4 * F.col(f"low{k}") + F.col(f"part{k}") * (F.coalesce(f"high{k}", f"low{k}") - F.col(f"low{k}"))
    return ranked.groupBy(*group).agg(*found).select(*group, quartile(1).alias("q25"), quartile(2).alias("q50"), quartile(3).alias("q75"))


def slow_trips(fact: DataFrame) -> DataFrame:
    """Trips that took longer than their route's upper quartile by 1.5 times its interquartile range.

    Durations have two decimals, so quartiles and limits are reckoned in whole
    numbers, and a trip exactly at the limit is not listed.
    """
    route = ["start", "end_trip"]
    known = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in route), F.col("duration") > 0)
    trips = fact.where(known).select("id_trip", *route, "duration", F.round(F.col("duration") * 100).cast("long").alias("cents"))
    usual = quartiles_by_group(trips, route, "cents").select(
        *route, (F.col("q50") / 400).alias("route_median"), (5 * F.col("q75") - 3 * F.col("q25")).alias("limit")
    )
    return (
        trips.join(usual, route)
        .where(F.col("cents") * 8 > F.col("limit"))
        .select("id_trip", *route, "duration", "route_median", (F.col("limit") / 800).alias("limit_hours"))
    )
