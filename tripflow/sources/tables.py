"""Reading the input tables from a folder of Parquet files (``<name>.parquet``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import TRIP_COLUMNS

TRIP_TABLES = ("trips", "trip_changes", "manual_trips")
DIMENSION_TABLES = ("trip_states", "locations", "vehicle_types")
INPUT_TABLES = ("trips", "trip_changes", "trip_file_lines", "trip_states", "locations", "vehicle_types")
TRIP_ID_DOUBLES = ("origen_viaje", "destino_viaje", "estado_actual", "tipo_vehiculo")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; trip ids stored as NaN become null."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if name in TRIP_TABLES:
        df = df.select(
            *[
                F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if c in TRIP_ID_DOUBLES else F.col(c)
                for c in TRIP_COLUMNS
            ]
        )
    return df


@dataclass(frozen=True)
class Dimensions:
    trip_states: DataFrame
    locations: DataFrame
    vehicle_types: DataFrame


def read_dimensions(spark: SparkSession, tables_dir: str) -> Dimensions:
    return Dimensions(
        read_table(spark, tables_dir, "trip_states"),
        read_table(spark, tables_dir, "locations"),
        read_table(spark, tables_dir, "vehicle_types"),
    )
