"""Jobs over delivered trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans import loads
from tripflow.plans.store import FactStore, new_work_dir
from tripflow.schemas import TRIP_COLUMNS
from tripflow.sources.dimension_files import dimensions_from_files
from tripflow.sources.ingest import TripFileIngest
from tripflow.sources.tables import read_dimensions, read_table
from tripflow.sources.trip_files import file_quality


def ingest_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted trip rows of all delivered files, ingested once each.

    The ingest runs twice to show that a rerun adds nothing; rejected lines are
    kept in the ingest's quarantine.
    """
    ingest = TripFileIngest(spark, new_work_dir(spark, "ingest_trip_files"))
    lines = read_table(spark, tables_dir, "trip_file_lines")
    ingest.ingest(lines)
    ingest.ingest(lines)
    return ingest.accepted()


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, accepted and rejected rows, column order, arrival."""
    return file_quality(read_table(spark, tables_dir, "trip_file_lines"))


def delivered_trips(spark: SparkSession, tables_dir: str, root: str, every_column: bool = False) -> DataFrame:
    """Accepted trips of the delivered files; rejected lines stay in quarantine under ``root``."""
    ingest = TripFileIngest(spark, f"{root}/trip_files")
    ingest.ingest(read_table(spark, tables_dir, "trip_file_lines"), every_column)
    return ingest.accepted().select(*TRIP_COLUMNS)


def files_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows appended from the delivered files' accepted trips."""
    store = FactStore(spark, new_work_dir(spark, "files_to_fact"))
    trips = delivered_trips(spark, tables_dir, store.root)
    return loads.full_load(store, trips, read_dimensions(spark, tables_dir), batch_id="delivered-files")


def source_files_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table loaded from delivered files alone, dimensions included."""
    store = FactStore(spark, new_work_dir(spark, "source_files_load"))
    trips = delivered_trips(spark, tables_dir, store.root, every_column=True)
    dims = dimensions_from_files(spark, read_table(spark, tables_dir, "dimension_file_lines"), store.root)
    return loads.full_load(store, trips, dims, batch_id="delivered-files")
