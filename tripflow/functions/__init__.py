"""Column -> Column functions built only from Spark's built-in expressions."""

from tripflow.functions.numeric import average_speed, fuel_for_trip, nan_to_null, round_half_even
from tripflow.functions.text import extract_first_number, full_name, parse_decimal_comma
from tripflow.functions.times import (
    assemble_timestamp,
    duration_hours,
    epoch_seconds,
    parse_change_time,
    parse_datetime,
    shift_bucket,
)

__all__ = [
    "assemble_timestamp",
    "average_speed",
    "duration_hours",
    "epoch_seconds",
    "extract_first_number",
    "fuel_for_trip",
    "full_name",
    "nan_to_null",
    "parse_change_time",
    "parse_datetime",
    "parse_decimal_comma",
    "round_half_even",
    "shift_bucket",
]
