"""Jobs about vehicles, drivers and trips over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs.core import current_fact, loaded_rows
from tripflow.operators import group_quartiles, moves, sweep, versions
from tripflow.sources.tables import read_table


def slow_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that took far longer than usual on their own route."""
    return group_quartiles.slow_trips(current_fact(spark, tables_dir))


def fleet_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most vehicles of each type on the road at once, per day."""
    return sweep.fleet_peak(current_fact(spark, tables_dir))


def driver_empty_km(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilometres of each driver with and between trips."""
    trips = loaded_rows(spark, tables_dir, keep=("origen_viaje", "destino_viaje", "km"))
    return moves.driver_empty_km(trips, read_table(spark, tables_dir, "locations"))


def depot_morning_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that each place needs in the morning, and has left at night."""
    trips = loaded_rows(spark, tables_dir, keep=("origen_viaje", "destino_viaje", "end_datetime"))
    return sweep.morning_stock(trips, read_table(spark, tables_dir, "locations"))


def trip_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every trip over both exports, with the period in which it held."""
    exports = (read_table(spark, tables_dir, name) for name in ("trips", "trip_changes"))
    return versions.trip_history(read_table(spark, tables_dir, "trip_states"), *exports)
