"""Delivered dimension files: complete lists of states, places and vehicle types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import LOCATION_SCHEMA, STATE_SCHEMA, VEHICLE_SCHEMA
from tripflow.sources.delimited import HEADER_NAMES
from tripflow.sources.ingest import FileIngest
from tripflow.sources.tables import Dimensions

#: How the names of each dimension's files start, and what columns the dimension has.
DIMENSION_FILES = {
    "trip_states": ("estados_", STATE_SCHEMA),
    "locations": ("locaciones_", LOCATION_SCHEMA),
    "vehicle_types": ("tipo_vehiculos_", VEHICLE_SCHEMA),
}


def latest_file(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the file received last of those whose name starts with ``prefix``; of several the greatest name."""
    files = lines.where(F.startswith("file_name", F.lit(prefix)))
    last = files.agg(F.max(F.struct("received_at", "file_name"))["file_name"]).first()[0]
    return files.where(F.col("file_name") == F.lit(last))


def dimensions_from_files(spark: SparkSession, lines: DataFrame, root: str) -> Dimensions:
    """The dimensions as their latest files give them, stored under ``root`` with their rejected lines.

    Raises ``ValueError`` for a file whose header lacks a column.
    """
    found = {}
    for name, (prefix, schema) in DIMENSION_FILES.items():
        ingest = FileIngest(spark, f"{root}/{name}", schema, HEADER_NAMES)
        ingest.ingest(latest_file(lines, prefix), every_column=True)
        found[name] = ingest.accepted().select(*schema.names)
    return Dimensions(**found)
