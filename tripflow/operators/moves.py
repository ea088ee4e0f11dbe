"""Empty moves of drivers between one trip and the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import epoch_seconds
from tripflow.operators.enrich import with_route_km


def moves_between(trips: DataFrame) -> DataFrame:
    """(name, origen_viaje, destino_viaje) of every move from a trip's destination to the next trip's origin.

    Trips of a driver are ordered by start, then id.  They are paired inside each
    start hour; hours then hand over their last destination to the first origin of
    the next one, so a driver with a large share of all trips is many small pieces.
    """
    place = ["start_datetime", "id_trip", "origen_viaje", "destino_viaje"]
    rows = trips.select("name", F.floor(epoch_seconds(F.col("start_datetime")) / 3600).alias("hour"), F.struct(*place).alias("trip"))
    inside = F.lead("trip").over(Window.partitionBy("name", "hour").orderBy("trip"))
    hours = rows.groupBy("name", "hour").agg(F.min("trip").alias("first"), F.max("trip").alias("trip"))
    across = F.lead("first").over(Window.partitionBy("name").orderBy("hour"))
    pairs = rows.select("name", "trip", inside.alias("next")).unionByName(hours.select("name", "trip", across.alias("next")))
    return pairs.where(F.col("next").isNotNull()).select(
        "name", F.col("trip.destino_viaje").alias("origen_viaje"), F.col("next.origen_viaje").alias("destino_viaje")
    )


def driver_empty_km(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Kilometres that each driver covers with and between trips.

    ``trips`` are fact rows with ``origen_viaje``, ``destino_viaje`` and unrounded ``km``;
    those without a name or a start are left out.  An unknown distance counts as 0
    and, between trips, as an unknown move.
    """
    named = trips.where(F.col("name").isNotNull() & F.col("start_datetime").isNotNull())
    empty = with_route_km(moves_between(named), locations)
    known = lambda km, on: F.when(F.lit(on), F.coalesce(km, F.lit(0.0))).otherwise(0.0)
    part = lambda rows, loaded: rows.select(
        "name",
        F.lit(int(loaded)).alias("trips"),
        known(F.col("km"), loaded).alias("loaded_km"),
        known(F.col("km"), not loaded).alias("empty_km"),
        (F.lit(not loaded) & F.col("km").isNull()).cast("int").alias("unknown_moves"),
    )
    total = F.col("loaded_km") + F.col("empty_km")
    return (
        part(named, True)
        .unionByName(part(empty, False))
        .groupBy("name")
        .agg(*(F.sum(c).alias(c) for c in ("trips", "loaded_km", "empty_km", "unknown_moves")))
        .withColumn("empty_share", F.when(total > 0, F.col("empty_km") / total))
    )
