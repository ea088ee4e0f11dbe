"""Idempotent ingestion of delivered files into a table.

Every run parses only files not yet recorded, writes their accepted rows and
quarantined lines to a folder of its own, and then records the files and that
folder in a registry.  Readers take only recorded folders, so a run that stops
before recording leaves nothing visible, and a rerun adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tripflow.schemas import TRIP_SCHEMA
from tripflow.sources.trip_files import parse_lines, require_columns

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("run_path", T.StringType()),
        T.StructField("ingested_at", T.StringType()),
    ]
)
LINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])
ACCEPTED_SCHEMA = T.StructType([*LINE_SCHEMA, *TRIP_SCHEMA])
REJECTED_SCHEMA = "file_name string, line_no bigint, line string, reason string"


class FileIngest:
    """Rows of ``schema`` ingested from delivered files under ``root``; ``renamed`` as in ``parse_lines``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, renamed: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.renamed = renamed

    def registry(self) -> DataFrame:
        try:
            return self.spark.read.schema(REGISTRY_SCHEMA).parquet(f"{self.root}/registry")
        except AnalysisException:
            return self.spark.createDataFrame([], REGISTRY_SCHEMA)

    def _runs(self) -> list[str]:
        return [r["run_path"] for r in self.registry().select("run_path").distinct().collect()]

    def _read(self, kind: str, schema: T.StructType | str) -> DataFrame:
        runs = self._runs()
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{p}/{kind}" for p in runs])

    def accepted(self) -> DataFrame:
        return self._read("accepted", T.StructType([*LINE_SCHEMA, *self.schema]))

    def rejected(self) -> DataFrame:
        return self._read("rejected", REJECTED_SCHEMA)

    def ingest(self, lines: DataFrame, every_column: bool = False) -> int:
        """Parse and store the files of ``lines`` not ingested before; returns their number.

        A column that a header lacks is null, or with ``every_column`` an error before anything is stored.
        """
        known = self.registry().select("file_name")
        fresh = lines.join(known, "file_name", "left_anti")
        files = fresh.select("file_name").distinct()
        run = f"{self.root}/runs/{uuid.uuid4().hex[:12]}"
        files.write.parquet(f"{run}/files")
        names = self.spark.read.parquet(f"{run}/files")
        n = names.count()
        if n == 0:
            return 0
        parsed = parse_lines(fresh.join(names, "file_name", "left_semi"), self.schema, self.renamed)
        if every_column:
            require_columns(parsed, self.schema)
        parsed.accepted.write.parquet(f"{run}/accepted")
        parsed.rejected.write.parquet(f"{run}/rejected")
        stamp = dt.datetime.now(dt.timezone.utc).isoformat()
        names.select("file_name", F.lit(run).alias("run_path"), F.lit(stamp).alias("ingested_at")).write.mode(
            "append"
        ).parquet(f"{self.root}/registry")
        return n


class TripFileIngest(FileIngest):
    """Trip rows ingested from delivered trip files."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, TRIP_SCHEMA)
