"""From raw trips and dimensions to fact rows.

One lazy plan: fill id gaps with medians, drop unfinished trips, attach the
state (dropping unknown states), locations, vehicle and route distance by
broadcast joins, derive the measures, drop cancellations and round.  Trip rows
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import average_speed, fuel_for_trip, round_half_even
from tripflow.functions.text import full_name
from tripflow.functions.times import assemble_timestamp, duration_hours, parse_change_time
from tripflow.operators.cleaning import column_medians, drop_missing_end, impute_median, not_cancelled
from tripflow.operators.enrich import join_state, join_vehicle_type, trip_locations, with_route_km
from tripflow.schemas import FACT_COLUMNS, IMPUTED_COLUMNS


def with_trip_times(trips: DataFrame) -> DataFrame:
    """Add start_datetime, end_datetime and unrounded duration_hours."""
    return trips.withColumns(
        {
            "start_datetime": assemble_timestamp(F.col("start_date"), F.col("start_time")),
            "end_datetime": assemble_timestamp(F.col("end_date"), F.col("end_time")),
        }
    ).withColumn("duration_hours", duration_hours(F.col("start_datetime"), F.col("end_datetime")))


def with_measures(
    trips: DataFrame, locations: DataFrame, vehicle_types: DataFrame, decimal_comma: bool = False
) -> DataFrame:
    """Add duration_hours, km, average_speed and theoretical_consumption, unrounded.

    Also carries the vehicle columns (vehicle_type and both ratings).
    """
    timed = with_trip_times(trips)
    routed = with_route_km(timed, locations)
    rated = join_vehicle_type(routed, vehicle_types, decimal_comma=decimal_comma)
    speed = average_speed(F.col("km"), F.col("duration_hours"))
    return rated.withColumn("average_speed", speed).withColumn(
        "theoretical_consumption",
        fuel_for_trip(F.col("urban_l_per_100km"), F.col("highway_l_per_100km"), F.col("average_speed"), F.col("km")),
    )


def build_fact_trip(
    trips: DataFrame,
    trip_states: DataFrame,
    locations: DataFrame,
    vehicle_types: DataFrame,
    medians: Mapping[str, float | None] | None = None,
    keep: tuple[str, ...] = (),
    decimal_comma: bool = False,
) -> DataFrame:
    """Fact rows (one per surviving raw row, repeats kept) in fact column order.

    ``medians`` defaults to the exact medians of ``trips`` itself.  ``keep``
    names extra columns of the raw rows to carry after the fact columns (for
    example ``changed_at`` for de-duplication).  ``decimal_comma`` reads a rating
    such as ``6,7 l`` as 6.7 instead of 6.
    """
    if medians is None:
        medians = column_medians(trips, IMPUTED_COLUMNS)
    filled = drop_missing_end(impute_median(trips, medians))
    labelled = not_cancelled(join_state(filled, trip_states))
    placed = trip_locations(labelled, locations)
    measured = with_measures(placed, locations, vehicle_types, decimal_comma)
    fact = measured.select(
        F.col("id_viaje").alias("id_trip"),
        "start",
        "end_trip",
        "state",
        "vehicle_type",
        full_name(F.col("nombre_chofer"), F.col("apellido_chofer")).alias("name"),
        "start_datetime",
        round_half_even(F.col("duration_hours")).alias("duration"),
        round_half_even(F.col("km")).alias("kilometers_traveled"),
        round_half_even(F.col("average_speed")).alias("average_speed"),
        round_half_even(F.col("theoretical_consumption")).alias("theoretical_consumption"),
        parse_change_time(F.col("last_update")).cast("date").alias("last_update"),
        *keep,
    )
    return fact


def fact_columns(df: DataFrame) -> DataFrame:
    return df.select(*FACT_COLUMNS)
