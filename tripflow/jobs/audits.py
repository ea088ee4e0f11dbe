"""Audit jobs of the incremental load of ``trip_changes`` into the initial load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs.core import loaded_store
from tripflow.plans import audits, loads
from tripflow.sources.tables import read_table


def batch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows counted by what the incremental load does with them."""
    store, dims = loaded_store(spark, tables_dir, "batch_outcomes")
    return audits.batch_outcomes(store, read_table(spark, tables_dir, "trip_changes"), dims)


def state_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new state of stored trips the change batch replaces."""
    store, dims = loaded_store(spark, tables_dir, "state_transitions")
    plan = loads.plan_incremental(store, read_table(spark, tables_dir, "trip_changes"), dims)
    if plan.kept is None:
        return spark.createDataFrame([], "old_state string, new_state string, trips bigint")
    replaced = plan.kept.join(plan.target.select("id_trip"), "id_trip", "left_semi")
    return audits.state_transitions(plan.target, replaced)


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows ignored as not newer than the mark, and whether their trip is stored."""
    store, _ = loaded_store(spark, tables_dir, "late_rows")
    return audits.late_rows(store.read(), read_table(spark, tables_dir, "trip_changes"))
