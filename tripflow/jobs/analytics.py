"""Analytics jobs over the current fact table (after the change batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs.core import current_fact, loaded_rows
from tripflow.operators import summaries


def route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, km and hours per origin and destination name pair."""
    return summaries.route_summary(current_fact(spark, tables_dir))


def driver_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, km, hours and litres per driver."""
    return summaries.driver_summary(current_fact(spark, tables_dir))


def vehicle_fuel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, km, litres and litres per 100 km per vehicle type."""
    return summaries.vehicle_fuel_summary(current_fact(spark, tables_dir))


def shift_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed trips, km and mean duration per work shift."""
    return summaries.shift_summary(current_fact(spark, tables_dir))


def weekday_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed trips per weekday and start hour."""
    return summaries.weekday_hour_matrix(current_fact(spark, tables_dir))


def driver_top_km_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three drivers with most km in each start month, ties included."""
    return summaries.driver_top_km_monthly(current_fact(spark, tables_dir))


def driver_daily_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per driver and start day, flagging days over twelve hours."""
    return summaries.driver_daily_hours(current_fact(spark, tables_dir))


def distance_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and litres per distance band."""
    return summaries.distance_bands(current_fact(spark, tables_dir))


def route_vehicle_fuel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean litres and km per route and vehicle type."""
    return summaries.route_vehicle_fuel(current_fact(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of duration per vehicle type."""
    return summaries.duration_quantiles(current_fact(spark, tables_dir))


def trip_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded trips with impossible or incomplete measures, with their flags."""
    return summaries.trip_anomalies(loaded_rows(spark, tables_dir))


def driver_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of one driver's loaded trips whose time intervals overlap."""
    return summaries.driver_overlaps(loaded_rows(spark, tables_dir))
