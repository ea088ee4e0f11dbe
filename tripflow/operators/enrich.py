"""Dimension lookups for trips: state labels, location names and coordinates,
vehicle labels and ratings, and route distances.

Dimensions are broadcast after a size check, so trip rows are never shuffled
for enrichment.  Ids are matched numerically (trip ids are doubles because of
gaps and filled medians), never by name.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import with_geodesic_km
from tripflow.plans.store import ensure_checkpoint_dir
from tripflow.operators.dimensions import location_points, route_distances, state_lookup, vehicle_fuel_ratings
from tripflow.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast, row_count_at_most


def join_state(trips: DataFrame, trip_states: DataFrame, id_col: str = "estado_actual", how: str = "inner") -> DataFrame:
    """Attach ``state``; the inner form drops null, unknown or fractional states."""
    lookup = bounded_broadcast(state_lookup(trip_states))
    return trips.join(lookup, F.col(id_col) == F.col("state_key"), how).drop("state_key")


def _points_as(points: DataFrame, prefix: str) -> DataFrame:
    return points.select(
        F.col("id").cast("double").alias(f"{prefix}_key"),
        F.col("nombre").alias(f"{prefix}_name"),
        F.col("lat").alias(f"lat_{prefix}"),
        F.col("lon").alias(f"long_{prefix}"),
    )


def trip_locations(
    trips: DataFrame,
    locations: DataFrame,
    origin_col: str = "origen_viaje",
    destination_col: str = "destino_viaje",
) -> DataFrame:
    """Add start/end_trip names and lat/long of origin and destination, by id.

    Unknown or null ids give nulls; the row count never changes.
    """
    points = location_points(locations)
    o = bounded_broadcast(_points_as(points, "origen"))
    d = bounded_broadcast(_points_as(points, "destino"))
    return (
        trips.join(o, F.col(origin_col) == F.col("origen_key"), "left")
        .join(d, F.col(destination_col) == F.col("destino_key"), "left")
        .drop("origen_key", "destino_key")
        .withColumnsRenamed({"origen_name": "start", "destino_name": "end_trip"})
    )


def join_vehicle_type(
    trips: DataFrame, vehicle_types: DataFrame, id_col: str = "tipo_vehiculo", decimal_comma: bool = False
) -> DataFrame:
    """Attach vehicle_type and numeric urban/highway ratings; unknown ids give nulls."""
    ratings = vehicle_fuel_ratings(vehicle_types, decimal_comma).select(
        F.col("id").cast("double").alias("vehicle_key"),
        F.col("tipo").alias("vehicle_type"),
        "urban_l_per_100km",
        "highway_l_per_100km",
    )
    return trips.join(bounded_broadcast(ratings), F.col(id_col) == F.col("vehicle_key"), "left").drop("vehicle_key")


# Routes (ordered location pairs) up to which the route matrix is solved once
# and broadcast to every trip plan.
ROUTE_TABLE_MAX_ROWS = BROADCAST_MAX_ROWS

# Gone with the DataFrame that is its key.
_ROUTES: WeakKeyDictionary[DataFrame, DataFrame] = WeakKeyDictionary()


def route_matrix(locations: DataFrame) -> DataFrame:
    """(r_o, r_d, r_km): km of every ordered pair of usable locations, ids as doubles.

    Solved once for every DataFrame of locations that is in use, so loads that share
    one also share its routes, and a table read again gets new ones.  Checkpointed,
    so later filters on distance never reach into the formula.
    """
    routes = _ROUTES.get(locations)
    if routes is None:
        routes = _ROUTES[locations] = _solve_routes(locations)
    return routes


def _solve_routes(locations: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(locations.sparkSession)
    return (
        route_distances(locations)
        .select(
            F.col("origin_id").cast("double").alias("r_o"),
            F.col("destination_id").cast("double").alias("r_d"),
            F.col("km").alias("r_km"),
        )
        .checkpoint()
    )


def with_route_km(
    trips: DataFrame,
    locations: DataFrame,
    origin_col: str = "origen_viaje",
    destination_col: str = "destino_viaje",
    out: str = "km",
) -> DataFrame:
    """Add the geodesic km between a trip's origin and destination locations.

    Many trips share a route, so distances are solved per route and joined to
    the trips.  When the location dimension is small enough that every
    possible route fits a broadcast (usable ids squared within the bound), the
    whole route matrix is solved and broadcast.  Otherwise
    only the distinct routes found in ``trips`` are solved, checkpointed to the
    shared work folder, and joined back by (origin, destination), broadcast
    when they turn out few; a hot route is then split by adaptive skew
    handling.
    """
    points = location_points(locations).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    n_points, small = row_count_at_most(points, BROADCAST_MAX_ROWS)
    if small and n_points * n_points <= ROUTE_TABLE_MAX_ROWS:
        routes = F.broadcast(route_matrix(locations))
    else:
        coords = bounded_broadcast(
            points.select(F.col("id").cast("double").alias("g_key"), F.col("lat").alias("g_lat"), F.col("lon").alias("g_lon"))
        )
        pairs = (
            trips.select(F.col(origin_col).alias("r_o"), F.col(destination_col).alias("r_d"))
            .where(F.col("r_o").isNotNull() & F.col("r_d").isNotNull())
            .distinct()
            .join(coords.withColumnsRenamed({"g_key": "r_o", "g_lat": "lat_o", "g_lon": "lon_o"}), "r_o")
            .join(coords.withColumnsRenamed({"g_key": "r_d", "g_lat": "lat_d", "g_lon": "lon_d"}), "r_d")
        )
        ensure_checkpoint_dir(trips.sparkSession)
        solved = (
            with_geodesic_km(pairs, "lat_o", "lon_o", "lat_d", "lon_d", out="r_km")
            .select("r_o", "r_d", "r_km")
            .checkpoint()
        )
        routes = bounded_broadcast(solved)
    joined = trips.join(
        routes,
        (F.col(origin_col) == F.col("r_o")) & (F.col(destination_col) == F.col("r_d")),
        "left",
    )
    return joined.drop("r_o", "r_d").withColumnRenamed("r_km", out)
