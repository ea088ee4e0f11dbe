"""Continuous upsert of trip change rows into the fact table.

Every micro-batch is one incremental load, recorded in the fact store's
commit log under the stream's micro-batch id; a micro-batch replayed after a
restart finds its id already committed and is skipped, so no batch is applied
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans.loads import incremental_load
from tripflow.plans.store import FactStore
from tripflow.schemas import TRIP_SCHEMA
from tripflow.sources.tables import Dimensions


def run_change_stream(
    spark: SparkSession,
    source_dir: str,
    store: FactStore,
    dims: Dimensions,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    name: str = "changes",
) -> None:
    """Apply every change file now in ``source_dir`` and stop.

    All of them are one batch by default, so that files of one delivery are never late
    for each other.  ``files_per_batch`` splits a backlog, if each file is a delivery.
    """
    source = spark.readStream.schema(TRIP_SCHEMA)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    changes = source.parquet(source_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        incremental_load(store, batch, dims, batch_id=f"{name}-{batch_id}")

    (
        changes.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
