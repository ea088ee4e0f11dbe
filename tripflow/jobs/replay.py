"""Jobs that replay or restart loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs.core import loaded_store
from tripflow.plans import loads
from tripflow.plans.replay import replay_by_month
from tripflow.plans.withdrawal import withdraw_batch
from tripflow.sources.tables import read_table


def monthly_batch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after replaying trip_changes month by month onto the initial load."""
    store, dims = loaded_store(spark, tables_dir, "monthly_batch_replay")
    changes = read_table(spark, tables_dir, "trip_changes")
    replay_by_month(store, changes, dims)
    # A second replay resumes after the last committed month: nothing is left to do.
    return replay_by_month(store, changes, dims)


def incremental_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after an interrupted upsert of trip_changes is run again to the end.

    The first attempt stops after writing its new version but before the
    commit, as a lost driver would; the table stays at the initial load.  The
    rerun completes and commits; a third run finds the batch recorded and
    changes nothing, although the mark has moved.
    """
    store, dims = loaded_store(spark, tables_dir, "incremental_restart")
    changes = read_table(spark, tables_dir, "trip_changes")
    plan = loads.plan_incremental(store, changes, dims)
    store.replacing(plan.staged)
    loads.incremental_load(store, changes, dims, batch_id="trip_changes")
    return loads.incremental_load(store, changes, dims, batch_id="trip_changes")


def batch_withdrawal(spark: SparkSession, tables_dir: str, month: str = "2024-12") -> DataFrame:
    """The fact table after all monthly batches, with one faulty month taken back out."""
    store, dims = loaded_store(spark, tables_dir, "batch_withdrawal")
    replay_by_month(store, read_table(spark, tables_dir, "trip_changes"), dims)
    return withdraw_batch(store, f"month-{month}")
