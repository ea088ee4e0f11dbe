"""Sweeps over events that raise or lower a level, such as vehicles on the road.

Events are summed per second before they are shuffled, and levels are carried
from day to day, so no task sees more than the 86,400 seconds of one group's day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import epoch_seconds

DAY = 86_400


def daily_peaks(events: DataFrame, group: list[str], sums: dict[str, Column], carried: bool) -> DataFrame:
    """Per group and day the highest level, and sums over the day's events.

    ``events`` has the group's columns, ``at`` (seconds since 1970) and ``change``, by
    which the level changes from that second on; changes of one second count
    together.  The level starts a day at what it was, if ``carried``, else at 0; the
    start counts too.  ``sums`` names sums over event columns.
    """
    seconds = events.groupBy(*group, "at").agg(F.sum("change").alias("change"), *(F.sum(c).alias(n) for n, c in sums.items()))
    seconds = seconds.withColumn("day", F.floor(F.col("at") / DAY))
    days = seconds.groupBy(*group, "day").agg(F.sum("change").alias("change"), *(F.sum(n).alias(n) for n in sums))
    earlier = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("change").over(earlier), F.lit(0)) if carried else F.lit(0)
    # A day begins with an event of its own at midnight, which brings the level and the day's sums.
    midnight = days.select(*group, "day", (F.col("day") * DAY).alias("at"), start.cast("long").alias("change"), *sums)
    steps = seconds.select(*group, "day", "at", "change", *(F.lit(None).cast("long").alias(n) for n in sums)).unionByName(midnight)
    level = F.sum("change").over(Window.partitionBy(*group, "day").orderBy("at"))
    return (
        steps.select(*group, "day", level.alias("level"), *sums)
        .groupBy(*group, "day")
        .agg(F.max("level").alias("peak"), *(F.max(n).alias(n) for n in sums))
        .withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))
    )


def fleet_peak(fact: DataFrame) -> DataFrame:
    """Per day and vehicle type the trips that start, and the most under way at one moment.

    A trip is under way from its start, included, for its duration, whose end is
    excluded; trips begun on earlier days count.
    """
    trips = fact.where(F.col("start_datetime").isNotNull() & (F.col("duration") > 0))
    start = epoch_seconds(F.col("start_datetime"))
    # Durations have two decimals, each a hundredth of an hour or 36 seconds.
    end = start + F.round(F.col("duration") * 100).cast("long") * 36
    event = lambda at, change: F.struct(at.alias("at"), F.lit(change).cast("long").alias("change"))
    events = trips.select("vehicle_type", F.inline(F.array(event(start, 1), event(end, -1))))
    peaks = daily_peaks(events, ["vehicle_type"], {"started": F.greatest("change", F.lit(0))}, carried=True)
    return peaks.where(F.col("started") > 0).select("day", "vehicle_type", "started", "peak")


def morning_stock(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Vehicles that each place needs at midnight so that every departure of the day finds one.

    ``trips`` has ``origen_viaje``, ``destino_viaje``, ``vehicle_type``, ``start_datetime`` and
    ``end_datetime``.  A vehicle that arrives at the moment of a departure can serve it.
    Ends of a trip at no known place are not counted.  Every day stands alone.
    """
    timed = trips.where(F.col("end_datetime") > F.col("start_datetime"))
    event = lambda place, at, change: F.struct(
        F.col(place).alias("place"), epoch_seconds(F.col(at)).alias("at"), F.lit(change).cast("long").alias("change")
    )
    ends = F.array(event("origen_viaje", "start_datetime", 1), event("destino_viaje", "end_datetime", -1))
    places = locations.select(F.col("id").alias("place_id"), F.col("id").cast("double").alias("place"))
    events = timed.select("vehicle_type", F.inline(ends)).join(places, "place").drop("place")
    sums = {"departures": F.greatest("change", F.lit(0)), "arrivals": F.greatest(-F.col("change"), F.lit(0))}
    peaks = daily_peaks(events, ["place_id", "vehicle_type"], sums, carried=False)
    ready = F.greatest("peak", F.lit(0))
    left = ready + F.col("arrivals") - F.col("departures")
    return peaks.select("day", "place_id", "vehicle_type", "departures", "arrivals", ready.alias("ready"), left.alias("left_over"))
