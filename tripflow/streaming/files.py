"""Continuous ingestion of delivered trip files.

The source is a folder where each arriving Parquet file holds the complete
lines of one or more delivered files.  Each micro-batch is parsed exactly as a
batch parse would and written to a folder named after the micro-batch id, in
overwrite mode.  Structured Streaming replays a micro-batch with the same id
and the same input after a failure, so a restart rewrites that folder instead
of adding rows twice; the checkpoint records which input files were taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tripflow.schemas import FILE_LINE_SCHEMA
from tripflow.sources.ingest import ACCEPTED_SCHEMA, REJECTED_SCHEMA
from tripflow.sources.trip_files import parse_trip_lines


def run_file_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 4,
) -> None:
    """Process every file now in ``source_dir`` and stop (an available-now trigger)."""
    lines = (
        spark.readStream.schema(FILE_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_trip_lines(batch)
        parsed.accepted.write.mode("overwrite").parquet(f"{output_dir}/accepted/batch={batch_id}")
        parsed.rejected.write.mode("overwrite").parquet(f"{output_dir}/rejected/batch={batch_id}")

    query = (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_output(spark: SparkSession, output_dir: str, kind: str = "accepted") -> DataFrame:
    """Rows the file stream has written so far (``accepted`` or ``rejected``)."""
    schema = ACCEPTED_SCHEMA if kind == "accepted" else REJECTED_SCHEMA
    empty = spark.createDataFrame([], schema)
    try:
        rows = spark.read.parquet(f"{output_dir}/{kind}")
    except AnalysisException:
        return empty
    return rows.select(*empty.columns)
