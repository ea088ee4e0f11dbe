"""What an incremental load did with each change row, and with each stored trip."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.cleaning import column_medians, impute_median, with_changed_at
from tripflow.operators.dedup import latest_per_key
from tripflow.operators.enrich import join_state
from tripflow.plans.fact import build_fact_trip
from tripflow.plans.loads import high_water_mark
from tripflow.plans.store import FactStore
from tripflow.schemas import CANCELLED_LABEL, FACT_COLUMNS, IMPUTED_COLUMNS, TRIP_COLUMNS
from tripflow.sources.tables import Dimensions

OUTCOMES = ("late", "no_end", "unknown_state", "cancelled", "superseded", "inserted", "updated")


def batch_row_outcomes(store: FactStore, batch: DataFrame, dims: Dimensions) -> DataFrame:
    """(row_id, id_viaje, outcome) for every batch row, as the incremental load
    against ``store``'s current table would treat it.

    The batch is numbered and written once to the store's staging area so that
    every branch sees the same row ids.
    """
    spark = store.spark
    target = store.read()
    mark = dt.datetime.combine(high_water_mark(target), dt.time())
    path = f"{store.root}/staging/outcomes-{uuid.uuid4().hex[:12]}"
    batch.select(*TRIP_COLUMNS).withColumn("row_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = with_changed_at(spark.read.parquet(path))
    late_cond = F.col("changed_at").isNull() | (F.col("changed_at") <= F.lit(mark).cast("timestamp_ntz"))
    late = rows.where(late_cond).select("row_id", "id_viaje", F.lit("late").alias("outcome"))
    newer = rows.where(~late_cond)
    if newer.isEmpty():
        return late
    medians = column_medians(newer, IMPUTED_COLUMNS)
    filled = impute_median(newer, medians)
    labelled = join_state(filled, dims.trip_states, how="left")
    reason = (
        F.when(F.col("end_date").isNull(), F.lit("no_end"))
        .when(F.col("state").isNull(), F.lit("unknown_state"))
        .when(F.col("state") == F.lit(CANCELLED_LABEL), F.lit("cancelled"))
    )
    dropped = labelled.select("row_id", "id_viaje", reason.alias("outcome")).where(F.col("outcome").isNotNull())
    built = build_fact_trip(newer, dims.trip_states, dims.locations, dims.vehicle_types, medians=medians, keep=("changed_at", "row_id"))
    order = ["changed_at", *[c for c in FACT_COLUMNS if c != "id_trip"], "row_id"]
    kept = latest_per_key(built.select("id_trip", *order), "id_trip", order).select("id_trip", F.col("row_id").alias("kept_row"))
    stored = target.select(F.col("id_trip").alias("stored_key"))
    survivors = (
        built.select("row_id", "id_trip")
        .join(kept, "id_trip", "left")
        .join(stored, F.col("id_trip") == F.col("stored_key"), "left")
        .select(
            "row_id",
            F.col("id_trip").alias("id_viaje"),
            F.when(F.col("row_id") != F.col("kept_row"), F.lit("superseded"))
            .when(F.col("stored_key").isNull(), F.lit("inserted"))
            .otherwise(F.lit("updated"))
            .alias("outcome"),
        )
    )
    return late.unionByName(dropped).unionByName(survivors)


def batch_outcomes(store: FactStore, batch: DataFrame, dims: Dimensions) -> DataFrame:
    """(outcome, rows): batch rows counted by what the load did with them."""
    return batch_row_outcomes(store, batch, dims).groupBy("outcome").agg(F.count("*").alias("rows"))


def state_transitions(target: DataFrame, replaced: DataFrame) -> DataFrame:
    """(old_state, new_state, trips) for stored trips that the batch replaces."""
    old = target.select("id_trip", F.col("state").alias("old_state"))
    new = replaced.select("id_trip", F.col("state").alias("new_state"))
    return old.join(new, "id_trip").groupBy("old_state", "new_state").agg(F.count("*").alias("trips"))


def late_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Change rows not strictly newer than the mark (or unreadable), and whether
    their trip is stored."""
    mark = dt.datetime.combine(high_water_mark(target), dt.time())
    stamped = with_changed_at(batch)
    late = stamped.where(F.col("changed_at").isNull() | (F.col("changed_at") <= F.lit(mark).cast("timestamp_ntz")))
    keys = target.select(F.col("id_trip"), F.lit(True).alias("stored"))
    return late.join(keys, F.col("id_viaje") == F.col("id_trip"), "left").select(
        "id_viaje", "changed_at", F.coalesce(F.col("stored"), F.lit(False)).alias("known")
    )
