"""Trips per current state, maintained from a stream of change rows.

Every micro-batch is reduced to the latest version of each trip and merged into a
snapshot table, where a version only gives way to a later one.  The snapshot is the
stream's whole state, so nothing else grows with the trips.  Counting it per state
label gives the current figures whatever the order and batching of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.joins import bounded_broadcast
from tripflow.operators.versions import latest_versions
from tripflow.plans.store import FactStore
from tripflow.schemas import TRIP_SCHEMA


def latest_versions_store(spark: SparkSession, root: str) -> FactStore:
    """A table for the latest version of every trip, kept by start month."""
    return FactStore(spark, root, TRIP_SCHEMA, key="id_viaje", part=F.substring("start_date", 1, 7))


def run_latest_versions_stream(
    spark: SparkSession, source_dir: str, snapshot: FactStore, checkpoint_dir: str, files_per_batch: int | None = None
) -> None:
    """Fold every change file now in ``source_dir`` into the latest-version snapshot.

    All of them are one batch by default; ``files_per_batch`` splits a backlog.
    """
    source = spark.readStream.schema(TRIP_SCHEMA)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch_key = f"latest-{batch_id}"
        if batch_key in snapshot.applied_batches():
            return
        stored = snapshot.read().join(bounded_broadcast(batch.select("id_viaje").distinct()), "id_viaje", "left_semi")
        staged, drop = snapshot.replacing(snapshot.stage(latest_versions(batch, stored).drop("changed_at")))
        snapshot.commit(staged, batch_key, drop)

    (
        source.parquet(source_dir)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def state_counts(latest: DataFrame, trip_states: DataFrame) -> DataFrame:
    """(state, trips): latest versions per state label, null for null or unknown ids."""
    labels = bounded_broadcast(
        trip_states.select(F.col("id").cast("double").alias("state_key"), F.col("descripcion").alias("state"))
    )
    return (
        latest.join(labels, F.col("estado_actual") == F.col("state_key"), "left")
        .groupBy("state")
        .agg(F.count("*").alias("trips"))
    )
