"""Arithmetic of the trip measures, with IEEE semantics made explicit.

Spark raises on division by zero in ANSI mode, so the divisions that may meet
a zero are written out case by case instead of relying on IEEE results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Speed at which a vehicle uses what its highway rating says.
HIGHWAY_SPEED_KMH = 120.0


def nan_to_null(x: Column) -> Column:
    """NaN becomes null, the way a relational table stores a missing number."""
    return F.when(~F.isnan(x), x)


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round by scaling, rounding the scaled double half to even, and unscaling.

    0.125 gives 0.12 and 0.575 gives 0.57 (its double is just below).
    Infinities and nulls pass through.
    """
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def average_speed(km: Column, hours: Column) -> Column:
    """km / hours; +Infinity for a positive distance in zero time, null for 0/0."""
    return (
        F.when(hours.isNull() | km.isNull(), F.lit(None).cast("double"))
        .when(hours == 0, F.when(km > 0, F.lit(float("inf"))).when(km < 0, F.lit(float("-inf"))))
        .otherwise(km / hours)
    )


def fuel_for_trip(urban: Column, highway: Column, speed: Column, km: Column) -> Column:
    """Litres for the whole trip.

    The rating per 100 km is ``urban`` at a standstill, ``highway`` at 120 km/h and
    on the straight line through both at any other speed.  An undefined result (NaN)
    is null.
    """
    rating = urban + (highway - urban) * speed / F.lit(HIGHWAY_SPEED_KMH)
    return nan_to_null(rating / F.lit(100.0) * km)
