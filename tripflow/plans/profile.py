"""The data-quality profile of raw trips, cleaned trips and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators import profiling
from tripflow.operators.cleaning import column_medians, drop_missing_end, impute_median
from tripflow.schemas import IMPUTED_COLUMNS, NUMERIC_TRIP_COLUMNS

DESCRIBE_METRICS = [("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
                    ("q25", "25%"), ("q50", "50%"), ("q75", "75%"), ("max", "max")]


def cleaned_trips(trips: DataFrame) -> DataFrame:
    """Raw trips with id gaps filled by medians and unfinished trips dropped."""
    return drop_missing_end(impute_median(trips, column_medians(trips, IMPUTED_COLUMNS)))


class ProfileReport:
    """The profile's metrics table, with both histograms computed on demand."""

    def __init__(self, trips: DataFrame, metrics: DataFrame):
        self._trips = trips
        self.metrics = metrics  # (stage, column_name, metric, value)

    @property
    def histogram_fixed(self) -> DataFrame:
        """Cleaned trips: ten equal-width bins per numeric column but the key."""
        cleaned = cleaned_trips(self._trips)
        return profiling.histogram_fixed(cleaned, [c for c in NUMERIC_TRIP_COLUMNS if c != "id_viaje"])

    @property
    def histogram_auto(self) -> DataFrame:
        """Raw trips: data-driven bins of the destination, state and vehicle ids."""
        return profiling.histogram_auto(self._trips, IMPUTED_COLUMNS)


def _stage_counts(df: DataFrame, stage: str, key: str | None = None) -> list[tuple]:
    """Rows, columns, nulls per column (and duplicates of ``key``) in one pass."""
    aggs = [F.count("*").alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    if key is not None:
        aggs.append(F.count_distinct(F.struct(F.col(key))).alias("__distinct"))
    row = df.agg(*aggs).collect()[0]
    out = [(stage, "*", "rows", float(row["__rows"])), (stage, "*", "columns", float(len(df.columns)))]
    out += [(stage, c, "nulls", float(row[c])) for c in df.columns]
    if key is not None:
        out.append((stage, key, "duplicates", float(row["__rows"] - row["__distinct"])))
    return out


def profile_report(trips: DataFrame, locations: DataFrame) -> ProfileReport:
    """Profile of raw trips, cleaned trips and locations.

    Each stage is one aggregate pass; the cleaned trips stay persisted only
    while the summary statistics pass over them again.  Only per-column scalars
    reach the driver, and the metrics table is built from them.
    """
    cleaned = cleaned_trips(trips).persist()
    rows = _stage_counts(trips, "raw", key="id_viaje") + _stage_counts(cleaned, "cleaned") + _stage_counts(locations, "locations")
    for r in profiling.describe_numeric(cleaned, NUMERIC_TRIP_COLUMNS).collect():
        for col, metric in DESCRIBE_METRICS:
            value = r[col]
            rows.append(("cleaned", r["column_name"], metric, None if value is None else float(value)))
    metrics = trips.sparkSession.createDataFrame(rows, "stage string, column_name string, metric string, value double")
    cleaned.unpersist()
    return ProfileReport(trips, metrics)
