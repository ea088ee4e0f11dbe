"""Reports over the fact table, and the views that publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import shift_bucket
from tripflow.operators.cleaning import completed_only

FACT_VIEW = "fact_trip"
HOURLY_VIEW = "vw_trip_by_hour"


def exact_sum(x: F.Column, scale: int = 2) -> F.Column:
    """Sum of values that carry ``scale`` decimals, summed as decimals so the
    result does not depend on row order; nulls skipped, null if none."""
    return F.sum(x.cast(f"decimal(38,{scale})")).cast("double")


def trips_by_hour(fact: DataFrame) -> DataFrame:
    """Completed trips and their km per start month, work shift and hour.

    Years are merged; the km sum is of the stored two-decimal values.
    """
    hour = F.hour("start_datetime")
    return (
        completed_only(fact)
        .select(
            F.month("start_datetime").alias("mes"),
            shift_bucket(hour).alias("turno"),
            hour.alias("hora"),
            "kilometers_traveled",
        )
        .groupBy("mes", "turno", "hora")
        .agg(F.count("*").alias("cantidad_viajes"), exact_sum(F.col("kilometers_traveled")).alias("km_acumulados"))
    )


def publish_views(fact: DataFrame) -> None:
    """Publish the current fact rows and the hourly report as session views."""
    fact.createOrReplaceTempView(FACT_VIEW)
    trips_by_hour(fact).createOrReplaceTempView(HOURLY_VIEW)
