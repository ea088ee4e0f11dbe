"""Jobs of the fact pipeline: the transform steps, the loads and the report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.text import full_name
from tripflow.functions.times import parse_change_time, shift_bucket
from tripflow.operators import cleaning, dimensions, enrich
from tripflow.operators.quality import fact_constraint_violations as violations_of, over_long_text
from tripflow.plans import loads, reports
from tripflow.plans.fact import build_fact_trip as build_fact, with_measures, with_trip_times
from tripflow.plans.store import FactStore, new_work_dir
from tripflow.schemas import FACT_COLUMNS, IMPUTED_COLUMNS, TRIP_COLUMNS
from tripflow.sources.tables import Dimensions, read_dimensions, read_table


def _trips(spark: SparkSession, tables_dir: str, name: str = "trips") -> DataFrame:
    return read_table(spark, tables_dir, name)


# -- loaded tables shared by many jobs ------------------------------------
def loaded_store(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[FactStore, Dimensions]:
    """A fresh store holding the full load of ``trips``."""
    dims = read_dimensions(spark, tables_dir)
    store = FactStore(spark, new_work_dir(spark, purpose))
    loads.full_load(store, _trips(spark, tables_dir), dims, batch_id="trips")
    return store, dims


def upserted_store(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[FactStore, Dimensions]:
    """A fresh store after the full load of ``trips`` and the upsert of ``trip_changes``."""
    store, dims = loaded_store(spark, tables_dir, purpose)
    loads.incremental_load(store, _trips(spark, tables_dir, "trip_changes"), dims, batch_id="trip_changes")
    return store, dims


def current_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table's rows after the change batch: what reports read as "current".  No table is written."""
    return loads.current_rows(_trips(spark, tables_dir), _trips(spark, tables_dir, "trip_changes"), read_dimensions(spark, tables_dir))


def loaded_rows(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = (), **options: bool) -> DataFrame:
    """The rows that the full load of ``trips`` stores; no table is written."""
    dims = read_dimensions(spark, tables_dir)
    return loads.full_load_rows(_trips(spark, tables_dir), dims, keep, **options).where(~over_long_text())


# -- transform steps ------------------------------------------------------
def column_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact medians of the destination, state and vehicle ids over all raw trips."""
    m = cleaning.column_medians(_trips(spark, tables_dir), IMPUTED_COLUMNS)
    return spark.createDataFrame(
        [(m["destino_viaje"], m["estado_actual"], m["tipo_vehiculo"])],
        "med_destino double, med_estado double, med_vehiculo double",
    )


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with missing destination, state and vehicle ids set to the medians."""
    trips = _trips(spark, tables_dir)
    filled = cleaning.impute_median(trips, cleaning.column_medians(trips, IMPUTED_COLUMNS))
    return filled.select("id_viaje", *IMPUTED_COLUMNS)


def drop_missing_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips that have an end date."""
    return cleaning.drop_missing_end(_trips(spark, tables_dir)).select(*TRIP_COLUMNS)


def join_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with a known state, and its label."""
    trips = _trips(spark, tables_dir)
    joined = enrich.join_state(trips, read_table(spark, tables_dir, "trip_states"))
    return joined.select("id_viaje", "estado_actual", "state")


def trip_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin and destination names and coordinates of every raw trip."""
    placed = enrich.trip_locations(_trips(spark, tables_dir), read_table(spark, tables_dir, "locations"))
    return placed.select("id_viaje", "start", "end_trip", "lat_origen", "long_origen", "lat_destino", "long_destino")


def join_vehicle_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle label and numeric fuel ratings of every raw trip."""
    rated = enrich.join_vehicle_type(_trips(spark, tables_dir), read_table(spark, tables_dir, "vehicle_types"))
    return rated.select("id_viaje", "vehicle_type", "urban_l_per_100km", "highway_l_per_100km")


def not_cancelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips not in state exactly ``cancelado``; unknown states are kept."""
    trips = _trips(spark, tables_dir)
    labelled = enrich.join_state(trips, read_table(spark, tables_dir, "trip_states"), how="left")
    return cleaning.not_cancelled(labelled).select("id_viaje", "state")


def completed_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips in state exactly ``completo``."""
    trips = _trips(spark, tables_dir)
    labelled = enrich.join_state(trips, read_table(spark, tables_dir, "trip_states"))
    return cleaning.completed_only(labelled).select("id_viaje", "start_date", "start_time")


def trip_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end date-times of every raw trip and its duration in hours."""
    return with_trip_times(_trips(spark, tables_dir)).select("id_viaje", "start_datetime", "end_datetime", "duration_hours")


def location_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations with their coordinate text read as numbers."""
    return dimensions.location_points(read_table(spark, tables_dir, "locations"))


def route_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geodesic km between every ordered pair of usable locations."""
    return dimensions.route_distances(read_table(spark, tables_dir, "locations"))


def vehicle_fuel_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric urban and highway fuel ratings of every vehicle type."""
    return dimensions.vehicle_fuel_ratings(read_table(spark, tables_dir, "vehicle_types"))


def trip_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded duration, distance, speed and fuel of every raw trip."""
    measured = with_measures(
        _trips(spark, tables_dir), read_table(spark, tables_dir, "locations"), read_table(spark, tables_dir, "vehicle_types")
    )
    return measured.select("id_viaje", "duration_hours", "km", "average_speed", "theoretical_consumption")


def driver_full_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw trip's driver name: given name, a space, surname."""
    trips = _trips(spark, tables_dir)
    return trips.select("id_viaje", full_name(F.col("nombre_chofer"), F.col("apellido_chofer")).alias("name"))


def change_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change time and change date of every change row."""
    changed = parse_change_time(F.col("last_update"))
    return _trips(spark, tables_dir, "trip_changes").select(
        "id_viaje", changed.alias("changed_at"), changed.cast("date").alias("change_date")
    )


def start_calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month, hour and work shift of each raw trip's start."""
    timed = with_trip_times(_trips(spark, tables_dir))
    hour = F.hour("start_datetime")
    return timed.select("id_viaje", F.month("start_datetime").alias("mes"), hour.alias("hora"), shift_bucket(hour).alias("turno"))


def build_fact_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of every surviving raw trip row (no per-key reduction)."""
    dims = read_dimensions(spark, tables_dir)
    return build_fact(_trips(spark, tables_dir), dims.trip_states, dims.locations, dims.vehicle_types)


def fact_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and text-length constraint violations of the built fact rows."""
    return violations_of(build_fact_trip(spark, tables_dir))


# -- loads ------------------------------------------------------------------
def full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after the initial load of ``trips``."""
    store, _ = loaded_store(spark, tables_dir, "full_load")
    return store.read()


def trips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published hourly completed-trip report over the loaded fact table."""
    loaded_store(spark, tables_dir, "trips_by_hour")
    return spark.table(reports.HOURLY_VIEW)


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded fact table's latest change date."""
    store, _ = loaded_store(spark, tables_dir, "high_water_mark")
    return spark.createDataFrame([(loads.high_water_mark(store.read()),)], "mark date")


def newer_than_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows strictly newer than the loaded table's mark."""
    store, _ = loaded_store(spark, tables_dir, "newer_than_mark")
    mark = dt.datetime.combine(loads.high_water_mark(store.read()), dt.time())
    return cleaning.newer_than_mark(_trips(spark, tables_dir, "trip_changes"), mark).select(*TRIP_COLUMNS)


def _incremental_plan(spark: SparkSession, tables_dir: str, purpose: str):
    store, dims = loaded_store(spark, tables_dir, purpose)
    return loads.plan_incremental(store, _trips(spark, tables_dir, "trip_changes"), dims)


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after upserting ``trip_changes`` into the initial load."""
    store, _ = upserted_store(spark, tables_dir, "incremental_load")
    return store.read()


def insert_new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept change-batch fact rows whose trip is not stored yet."""
    plan = _incremental_plan(spark, tables_dir, "insert_new_keys")
    if plan.kept is None:
        return plan.target.limit(0)
    return plan.kept.join(plan.target.select("id_trip"), "id_trip", "left_anti").select(*FACT_COLUMNS)


def update_matched_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept change-batch fact rows that replace stored trips."""
    plan = _incremental_plan(spark, tables_dir, "update_matched_keys")
    if plan.kept is None:
        return plan.target.limit(0)
    return plan.kept.join(plan.target.select("id_trip"), "id_trip", "left_semi").select(*FACT_COLUMNS)


def report_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly completed-trip report after the change batch is upserted."""
    upserted_store(spark, tables_dir, "report_after_changes")
    return spark.table(reports.HOURLY_VIEW)
