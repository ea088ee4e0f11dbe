"""A load that takes an export only if everything in it can be resolved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import parse_change_time
from tripflow.operators.cleaning import column_medians, drop_missing_end, impute_median
from tripflow.operators.dimensions import location_points, vehicle_fuel_ratings
from tripflow.operators.enrich import join_state
from tripflow.operators.joins import bounded_broadcast
from tripflow.operators.quality import FactConstraintError
from tripflow.plans.fact import with_trip_times
from tripflow.plans.loads import full_load, latest_raw_rows
from tripflow.plans.store import FactStore, ensure_checkpoint_dir
from tripflow.schemas import IMPUTED_COLUMNS
from tripflow.sources.tables import Dimensions


class UnresolvedTripsError(FactConstraintError):
    """An export was refused; ``problems`` lists why, as (id_viaje, problem)."""

    def __init__(self, problems: DataFrame):
        super().__init__("the export has trips that cannot be resolved; see problems")
        self.problems = problems


def load_problems(trips: DataFrame, dims: Dimensions) -> DataFrame:
    """(id_viaje, problem) for each trip that a load would store, or drop as cancelled, with something unresolved.

    Problems: ``unknown_place``, ``no_coordinates``, ``unknown_vehicle``,
    ``no_rating``, ``bad_time`` and ``bad_update``, each at most once for a trip.
    Dimensions are broadcast after a size check, so trips are only shuffled to find
    their latest row.
    """
    latest = latest_raw_rows(impute_median(trips, column_medians(trips, IMPUTED_COLUMNS)))
    rows = with_trip_times(join_state(drop_missing_end(latest), dims.trip_states))
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    places = bounded_broadcast(location_points(dims.locations).select(F.col("id").cast("double"), located.alias("located")))
    rated = F.col("urban_l_per_100km").isNotNull() & F.col("highway_l_per_100km").isNotNull()
    vehicles = bounded_broadcast(vehicle_fuel_ratings(dims.vehicle_types).select(F.col("id").cast("double"), rated.alias("rated")))
    found = (
        rows.join(places.toDF("origin_id", "origin"), F.col("origen_viaje") == F.col("origin_id"), "left")
        .join(places.toDF("target_id", "target"), F.col("destino_viaje") == F.col("target_id"), "left")
        .join(vehicles.toDF("vehicle_id", "rated"), F.col("tipo_vehiculo") == F.col("vehicle_id"), "left")
    )
    problems = {
        "unknown_place": F.col("origin").isNull() | F.col("target").isNull(),
        "no_coordinates": ~F.coalesce("origin", F.lit(True)) | ~F.coalesce("target", F.lit(True)),
        "unknown_vehicle": F.col("rated").isNull(),
        "no_rating": ~F.coalesce("rated", F.lit(True)),
        "bad_time": F.col("start_datetime").isNull() | F.col("end_datetime").isNull(),
        "bad_update": parse_change_time(F.col("last_update")).isNull(),
    }
    listed = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in problems.items())))
    return found.select("id_viaje", F.explode(listed).alias("problem"))


def strict_load(store: FactStore, trips: DataFrame, dims: Dimensions, batch_id: str | None = None) -> DataFrame:
    """Load ``trips`` as a full load does, or raise :class:`UnresolvedTripsError` before anything is written."""
    ensure_checkpoint_dir(store.spark)
    problems = load_problems(trips, dims).checkpoint()
    if not problems.isEmpty():
        raise UnresolvedTripsError(problems)
    return full_load(store, trips, dims, batch_id)
