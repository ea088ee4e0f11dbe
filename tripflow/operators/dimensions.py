"""Parsing and checking of the three dimensions: states, locations, vehicle types.

Dimension values are parsed once, before any join, so the per-trip plan only
looks them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import with_geodesic_km
from tripflow.functions.text import extract_first_number, parse_decimal_comma
from tripflow.operators.joins import bounded_broadcast
from tripflow.plans.store import ensure_checkpoint_dir


def location_points(locations: DataFrame) -> DataFrame:
    """(id, nombre, lat, lon): decimal-comma coordinate text read as degrees."""
    return locations.select(
        "id",
        "nombre",
        parse_decimal_comma(F.col("lat")).alias("lat"),
        parse_decimal_comma(F.col("long")).alias("lon"),
    )


def vehicle_fuel_ratings(vehicle_types: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """(id, tipo, urban_l_per_100km, highway_l_per_100km) from free-text ratings."""
    return vehicle_types.select(
        "id",
        "tipo",
        extract_first_number(F.col("consumo_urbano"), decimal_comma).alias("urban_l_per_100km"),
        extract_first_number(F.col("consumo_120kmh"), decimal_comma).alias("highway_l_per_100km"),
    )


def route_distances(locations: DataFrame) -> DataFrame:
    """Geodesic km for every ordered pair of locations with usable coordinates.

    The output is the full origin x destination matrix of the location
    dimension, pairs of an id with itself included.  One side is broadcast only
    when the dimension is proven small; otherwise Spark plans a partitioned
    cartesian product.  The distance is solved once per pair here, so trip
    plans join this table instead of solving per trip.

    The result is a reliable checkpoint in the shared work folder: the staged
    iterations must not be inlined into later filters on ``km`` (the optimizer
    would grow such a predicate exponentially), and lost executors re-read it
    instead of solving again.
    """
    pts = location_points(locations).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    origins = pts.select(F.col("id").alias("origin_id"), F.col("lat").alias("lat_o"), F.col("lon").alias("lon_o"))
    dests = pts.select(F.col("id").alias("destination_id"), F.col("lat").alias("lat_d"), F.col("lon").alias("lon_d"))
    # The exchange keeps the pair loop and the distance arithmetic in separate
    # generated functions, each small enough for the JIT compiler.
    pairs = origins.crossJoin(bounded_broadcast(dests)).repartition(
        origins.sparkSession.sparkContext.defaultParallelism, "origin_id"
    )
    with_km = with_geodesic_km(pairs, "lat_o", "lon_o", "lat_d", "lon_d", out="km")
    ensure_checkpoint_dir(locations.sparkSession)
    return with_km.select("origin_id", "destination_id", "km").checkpoint()


def state_lookup(trip_states: DataFrame) -> DataFrame:
    """(state_key double, state label) for numeric matching against trip ids."""
    return trip_states.select(F.col("id").cast("double").alias("state_key"), F.col("descripcion").alias("state"))
