"""Versions of trips across exports: the latest row per trip, conflicts, copies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.cleaning import with_changed_at
from tripflow.operators.dedup import latest_per_key, mark_repeats
from tripflow.operators.enrich import join_state
from tripflow.schemas import TRIP_COLUMNS


def latest_versions(*exports: DataFrame) -> DataFrame:
    """One row per id_viaje over all exports: latest changed_at (unreadable
    lowest), ties to the row sorting last on the other columns, nulls first."""
    rows = exports[0].select(*TRIP_COLUMNS)
    for e in exports[1:]:
        rows = rows.unionByName(e.select(*TRIP_COLUMNS))
    return latest_per_key(with_changed_at(rows), "id_viaje", ["changed_at"])


def duplicate_rows(trips: DataFrame) -> DataFrame:
    """Rows delivered more than once (all columns equal, nulls equal): key, change text, copies."""
    # Grouping all rows by all columns would hold nearly the whole table in the tasks' memory.
    return (
        mark_repeats(trips.select(*TRIP_COLUMNS), TRIP_COLUMNS, "repeated")
        .where("repeated")
        .groupBy(*TRIP_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select("id_viaje", "last_update", "copies")
    )


def version_conflicts(changes: DataFrame) -> DataFrame:
    """Keys occurring more than once: occurrences, distinct versions, and whether
    two distinct versions share the latest change time."""
    stamped = with_changed_at(changes.select(*TRIP_COLUMNS))
    per_key = (
        stamped.groupBy("id_viaje")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(F.struct(*TRIP_COLUMNS)).alias("versions"),
            F.max("changed_at").alias("latest"),
        )
        .where(F.col("rows") > 1)
    )
    distinct_rows = stamped.dropDuplicates(TRIP_COLUMNS).select("id_viaje", "changed_at")
    at_latest = (
        distinct_rows.join(per_key.select("id_viaje", "latest"), "id_viaje")
        .where(F.col("changed_at").eqNullSafe(F.col("latest")))
        .groupBy("id_viaje")
        .agg(F.count("*").alias("at_latest"))
    )
    return per_key.join(at_latest, "id_viaje", "left").select(
        "id_viaje", "rows", "versions", (F.coalesce(F.col("at_latest"), F.lit(0)) >= 2).alias("tied_latest")
    )


def trip_periods(*exports: DataFrame) -> DataFrame:
    """All versions of every trip with the period in which each held.

    One row per trip and readable change time (of several rows the one that sorts last
    on the other columns), with ``version`` counted from 1, ``valid_from`` and
    ``valid_to``, which is null for the version that still holds.
    """
    rows = reduce(DataFrame.unionByName, (e.select(*TRIP_COLUMNS) for e in exports))
    rest = [c for c in TRIP_COLUMNS if c != "id_viaje"]
    stamped = with_changed_at(rows, "valid_from").where(F.col("valid_from").isNotNull())
    kept = stamped.groupBy("id_viaje", "valid_from").agg(F.max(F.struct(*rest)).alias("row"))
    order = Window.partitionBy("id_viaje").orderBy("valid_from")
    return kept.select(
        "id_viaje",
        F.row_number().over(order).alias("version"),
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
        "row.*",
    )


def trip_history(trip_states: DataFrame, *exports: DataFrame) -> DataFrame:
    """State of every trip in each of its periods, and how many hours it lasted."""
    labelled = join_state(trip_periods(*exports), trip_states, how="left")
    hours = F.timestamp_diff("SECOND", F.col("valid_from"), F.col("valid_to")) / F.lit(3600.0)
    return labelled.select("id_viaje", "version", "state", "valid_from", "valid_to", hours.alias("hours"))
