"""Business summaries over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import epoch_seconds, shift_bucket
from tripflow.operators.cleaning import completed_only
from tripflow.operators.intervals import overlapping_pairs
from tripflow.operators.topk import top_k_with_ties
from tripflow.plans.reports import exact_sum


def _finite(x):
    return F.when(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def route_summary(fact: DataFrame) -> DataFrame:
    """Trips, km and hours per (start, end_trip) name pair."""
    return fact.groupBy("start", "end_trip").agg(
        F.count("*").alias("trips"),
        exact_sum(F.col("kilometers_traveled")).alias("km_total"),
        exact_sum(F.col("duration")).alias("hours_total"),
    )


def driver_summary(fact: DataFrame) -> DataFrame:
    """Trips, km, hours, finite litres and count of infinite fuel values per driver name."""
    fuel = F.col("theoretical_consumption")
    return fact.groupBy("name").agg(
        F.count("*").alias("trips"),
        exact_sum(F.col("kilometers_traveled")).alias("km_total"),
        exact_sum(F.col("duration")).alias("hours_total"),
        exact_sum(_finite(fuel)).alias("litres_total"),
        F.count_if(F.abs(fuel) == F.lit(float("inf"))).alias("infinite_fuel"),
    )


def vehicle_fuel_summary(fact: DataFrame) -> DataFrame:
    """Trips, km and finite litres per vehicle type, and litres per 100 km."""
    fuel = _finite(F.col("theoretical_consumption"))
    out = fact.groupBy("vehicle_type").agg(
        F.count("*").alias("trips"),
        exact_sum(F.when(fuel.isNotNull(), F.col("kilometers_traveled"))).alias("km_total"),
        exact_sum(fuel).alias("litres_total"),
    )
    return out.withColumn(
        "l_per_100km",
        F.when(F.col("km_total").isNotNull() & (F.col("km_total") != 0), F.col("litres_total") / F.col("km_total") * F.lit(100.0)),
    )


def shift_summary(fact: DataFrame) -> DataFrame:
    """Completed trips, km and mean duration per work shift."""
    return (
        completed_only(fact)
        .withColumn("turno", shift_bucket(F.hour("start_datetime")))
        .groupBy("turno")
        .agg(
            F.count("*").alias("trips"),
            exact_sum(F.col("kilometers_traveled")).alias("km_total"),
            F.avg("duration").alias("mean_duration"),
        )
    )


def weekday_hour_matrix(fact: DataFrame) -> DataFrame:
    """Completed trips per ISO weekday (1 Monday .. 7 Sunday) and start hour."""
    done = completed_only(fact).where(F.col("start_datetime").isNotNull())
    weekday = ((F.dayofweek("start_datetime") + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")
    return done.groupBy(weekday.alias("weekday"), F.hour("start_datetime").alias("hora")).agg(F.count("*").alias("trips"))


def driver_top_km_monthly(fact: DataFrame, k: int = 3) -> DataFrame:
    """The k drivers with most km in each start month, ties included."""
    per_driver = (
        fact.where(F.col("name").isNotNull() & F.col("start_datetime").isNotNull())
        .groupBy(F.date_format("start_datetime", "yyyy-MM").alias("month"), "name")
        .agg(F.coalesce(exact_sum(F.col("kilometers_traveled")), F.lit(0.0)).alias("km"))
    )
    return top_k_with_ties(per_driver, ["month"], "name", "km", k).select("month", "name", "km", F.col("rank").cast("int"))


def driver_daily_hours(fact: DataFrame, limit_hours: float = 12.0) -> DataFrame:
    """Trips and positive hours per driver and start day, flagging long days."""
    rows = fact.where(F.col("name").isNotNull() & F.col("start_datetime").isNotNull())
    out = rows.groupBy("name", F.to_date("start_datetime").alias("day")).agg(
        F.count("*").alias("trips"),
        F.coalesce(exact_sum(F.when(F.col("duration") > 0, F.col("duration"))), F.lit(0.0)).alias("hours"),
    )
    return out.withColumn("over_12h", F.col("hours") > F.lit(limit_hours))


# Distance bands in km: label, inclusive lower bound, exclusive upper bound.
DISTANCE_BANDS = [("0-5", 0.0, 5.0), ("5-20", 5.0, 20.0), ("20-50", 20.0, 50.0), ("50-200", 50.0, 200.0), ("200+", 200.0, None)]


def distance_band(km):
    out = F.when(km.isNull(), F.lit("unknown"))
    for label, lo, hi in DISTANCE_BANDS:
        cond = km >= lo if hi is None else (km >= lo) & (km < hi)
        out = out.when(cond, F.lit(label))
    return out


def distance_bands(fact: DataFrame) -> DataFrame:
    """Trips and finite litres per distance band."""
    return fact.groupBy(distance_band(F.col("kilometers_traveled")).alias("band")).agg(
        F.count("*").alias("trips"), exact_sum(_finite(F.col("theoretical_consumption"))).alias("litres_total")
    ).where(F.col("band").isNotNull())


def route_vehicle_fuel(fact: DataFrame) -> DataFrame:
    """Mean litres and km per (start, end_trip, vehicle_type) over finite fuel rows."""
    finite = fact.where(_finite(F.col("theoretical_consumption")).isNotNull())
    return finite.groupBy("start", "end_trip", "vehicle_type").agg(
        F.count("*").alias("trips"),
        F.avg("theoretical_consumption").alias("mean_litres"),
        F.avg("kilometers_traveled").alias("mean_km"),
    )


def duration_quantiles(fact: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate p50, p90, p99 of duration per vehicle type (rank error <= n/accuracy)."""
    d = F.col("duration")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (
        fact.where(d.isNotNull())
        .groupBy("vehicle_type")
        .agg(F.count(d).alias("n"), q.alias("q"))
        .select("vehicle_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


# Speed above which a trip is flagged as implausible, km/h.
OVERSPEED_KMH = 150.0


def trip_anomalies(fact: DataFrame) -> DataFrame:
    """Per trip, flags for impossible or incomplete measures; only flagged trips."""

    def flag(c):
        return F.coalesce(c, F.lit(False))

    speed = F.col("average_speed")
    flagged = fact.select(
        "id_trip",
        flag(F.col("duration") < 0).alias("negative_duration"),
        flag(F.col("duration") == 0).alias("zero_duration"),
        flag((speed > OVERSPEED_KMH) | (F.abs(speed) == F.lit(float("inf")))).alias("overspeed"),
        (F.col("start").isNull() | F.col("end_trip").isNull()).alias("unknown_place"),
        F.col("vehicle_type").isNull().alias("unknown_vehicle"),
        F.col("duration").isNull().alias("missing_time"),
    )
    flags = [c for c in flagged.columns if c != "id_trip"]
    any_flag = F.greatest(*[F.col(c) for c in flags])
    return flagged.where(any_flag)


def driver_overlaps(fact: DataFrame) -> DataFrame:
    """Pairs of one driver's trips whose intervals overlap for more than zero time."""
    rows = fact.where(F.col("name").isNotNull() & F.col("start_datetime").isNotNull() & (F.col("duration") > 0))
    start = epoch_seconds(F.col("start_datetime")).cast("double")
    timed = rows.select("name", "id_trip", start.alias("s"), (start + F.col("duration") * F.lit(3600.0)).alias("e"))
    pairs = overlapping_pairs(timed, "name", "id_trip", "s", "e")
    return pairs.select(
        "name", F.col("key_a").alias("id_a"), F.col("key_b").alias("id_b"), (F.col("overlap_seconds") / F.lit(3600.0)).alias("overlap_hours")
    )
