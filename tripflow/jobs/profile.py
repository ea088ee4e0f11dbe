"""Profiling jobs over the raw and cleaned trips and the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import profiling
from tripflow.plans.profile import cleaned_trips, profile_report as build_profile
from tripflow.schemas import IMPUTED_COLUMNS, NUMERIC_TRIP_COLUMNS, TRIP_COLUMNS
from tripflow.sources.tables import INPUT_TABLES, read_table


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of the cleaned trips' numeric columns."""
    return profiling.describe_numeric(cleaned_trips(read_table(spark, tables_dir, "trips")), NUMERIC_TRIP_COLUMNS)


def approx_profile_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As describe_numeric, with one-pass approximate quartiles."""
    return profiling.describe_numeric_approx(cleaned_trips(read_table(spark, tables_dir, "trips")), NUMERIC_TRIP_COLUMNS)


def column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and non-null count of every raw trip column."""
    return profiling.column_info(read_table(spark, tables_dir, "trips"))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the six input tables."""
    return profiling.table_shape({n: read_table(spark, tables_dir, n) for n in INPUT_TABLES})


def histogram_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width bins of each cleaned numeric trip column but the key."""
    cleaned = cleaned_trips(read_table(spark, tables_dir, "trips"))
    return profiling.histogram_fixed(cleaned, [c for c in NUMERIC_TRIP_COLUMNS if c != "id_viaje"])


def histogram_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-driven bins of the raw destination, state and vehicle ids."""
    return profiling.histogram_auto(read_table(spark, tables_dir, "trips"), IMPUTED_COLUMNS)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five raw trips by key, change text and the other columns."""
    order = ["id_viaje", "last_update"] + [c for c in TRIP_COLUMNS if c not in ("id_viaje", "last_update")]
    return profiling.preview(read_table(spark, tables_dir, "trips"), order)


def duplicate_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated trip keys in each raw trip export."""
    tables = {n: read_table(spark, tables_dir, n) for n in ("trips", "trip_changes")}
    return profiling.duplicate_key_count(tables, "id_viaje")


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts per column of raw trips, cleaned trips and locations."""
    trips = read_table(spark, tables_dir, "trips")
    return (
        profiling.null_counts(trips, "raw")
        .unionByName(profiling.null_counts(cleaned_trips(trips), "cleaned"))
        .unionByName(profiling.null_counts(read_table(spark, tables_dir, "locations"), "locations"))
    )


def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long (stage, column_name, metric, value) profile; histograms are on the report object."""
    return build_profile(read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "locations")).metrics
