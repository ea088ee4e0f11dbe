"""Jobs over the raw exports and the dimensions: versions, references, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.names import normal_name_column
from tripflow.functions.text import full_name
from tripflow.operators.cleaning import column_medians, impute_median
from tripflow.operators.dimensions import location_points, vehicle_fuel_ratings
from tripflow.operators.joins import bounded_broadcast
from tripflow.operators.versions import duplicate_rows, latest_versions, version_conflicts as conflicts_of
from tripflow.schemas import CANCELLED_LABEL, IMPUTED_COLUMNS
from tripflow.sources.tables import read_table

EDGE_SPACE = r"^\s+|\s+$"


def _location_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    locs = read_table(spark, tables_dir, "locations")
    return bounded_broadcast(locs.select(F.col("id").cast("double").alias("loc_key"), F.col("nombre").alias("location_name")))


def _state_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    states = read_table(spark, tables_dir, "trip_states")
    return bounded_broadcast(states.select(F.col("id").cast("double").alias("state_key"), F.col("descripcion").alias("state")))


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_versions(read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "trip_changes"))


def start_month(date_text: F.Column) -> F.Column:
    """yyyy-MM of a yyyy-MM-dd date text."""
    return F.substring(date_text, 1, 7)


def depot_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trips leaving each origin, with their share of all departures."""
    pairs = read_table(spark, tables_dir, "trips").select("origen_viaje", "id_viaje").distinct()
    per_origin = pairs.groupBy("origen_viaje").agg(F.count("*").alias("trips"))
    total = per_origin.agg(F.sum("trips")).collect()[0][0] or 0
    named = per_origin.join(_location_names(spark, tables_dir), F.col("origen_viaje") == F.col("loc_key"), "left")
    return named.select(
        "origen_viaje", "location_name", "trips", (F.col("trips") / F.lit(float(total) if total else None)).alias("share")
    )


def monthly_state_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per start month and current state label, from each trip's latest version."""
    latest = _latest(spark, tables_dir).join(
        _state_labels(spark, tables_dir), F.col("estado_actual") == F.col("state_key"), "left"
    )
    return latest.groupBy(start_month(F.col("start_date")).alias("month"), "state").agg(F.count("*").alias("trips"))


def cancellation_rate_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trips whose latest version is cancelled, per origin."""
    latest = _latest(spark, tables_dir).join(
        _state_labels(spark, tables_dir), F.col("estado_actual") == F.col("state_key"), "left"
    )
    per_origin = latest.groupBy("origen_viaje").agg(
        F.count("*").alias("trips"), F.count_if(F.col("state") == F.lit(CANCELLED_LABEL)).alias("cancelled")
    )
    named = per_origin.join(_location_names(spark, tables_dir), F.col("origen_viaje") == F.col("loc_key"), "left")
    return named.select("origen_viaje", "location_name", "trips", "cancelled", (F.col("cancelled") / F.col("trips")).alias("rate"))


def approx_distinct_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct (given name, surname) pairs per start month (HyperLogLog++)."""
    trips = read_table(spark, tables_dir, "trips")
    driver = F.struct(F.col("nombre_chofer"), F.col("apellido_chofer"))
    return trips.groupBy(start_month(F.col("start_date")).alias("month")).agg(
        F.approx_count_distinct(driver, 0.01).alias("drivers")
    )


def approx_top_routes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent (origin, destination) id pairs among raw trip rows.

    Counts are exact: a grouped count is combined on the map side, so even a
    hot depot's routes reduce before the shuffle; only the top k is kept.
    """
    trips = read_table(spark, tables_dir, "trips").where(
        F.col("origen_viaje").isNotNull() & F.col("destino_viaje").isNotNull()
    )
    counts = trips.groupBy("origen_viaje", "destino_viaje").agg(F.count("*").alias("trips"))
    return counts.orderBy(F.col("trips").desc(), "origen_viaje", "destino_viaje").limit(k)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign-key values of the raw exports that match no dimension id."""
    dims = {
        "locations": read_table(spark, tables_dir, "locations"),
        "trip_states": read_table(spark, tables_dir, "trip_states"),
        "vehicle_types": read_table(spark, tables_dir, "vehicle_types"),
    }
    known = None
    for name, df in dims.items():
        ids = df.select(F.lit(name).alias("dim"), F.col("id").cast("double").alias("value"))
        known = ids if known is None else known.unionByName(ids)
    known = bounded_broadcast(known.distinct())
    checked = [
        ("origen_viaje", "locations"),
        ("destino_viaje", "locations"),
        ("estado_actual", "trip_states"),
        ("tipo_vehiculo", "vehicle_types"),
    ]
    out = None
    for table in ("trips", "trip_changes"):
        rows = read_table(spark, tables_dir, table)
        refs = rows.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(d).alias("dim"), F.col(c).alias("value")) for c, d in checked])
            ).alias("r")
        ).select(F.lit(table).alias("table_name"), "r.*")
        refs = refs.where(F.col("value").isNotNull())
        orphans = refs.join(known, ["dim", "value"], "left_anti")
        counted = orphans.groupBy("table_name", "column_name", "value").agg(F.count("*").alias("rows"))
        out = counted if out is None else out.unionByName(counted)
    return out


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip rows delivered more than once, with their number of copies."""
    return duplicate_rows(read_table(spark, tables_dir, "trips"))


def version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys repeated in the change batch and whether their latest versions conflict."""
    return conflicts_of(read_table(spark, tables_dir, "trip_changes"))


def driver_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised driver names written in more than one raw form."""
    trips = read_table(spark, tables_dir, "trips")
    named = trips.select(full_name(F.col("nombre_chofer"), F.col("apellido_chofer")).alias("name"), "id_viaje").where(
        F.col("name").isNotNull()
    )
    pairs = named.distinct()
    forms = pairs.select("name").distinct().withColumn("normal", normal_name_column(F.col("name")))
    grouped = pairs.join(forms, "name").groupBy("normal").agg(
        F.count_distinct("name").alias("variants"), F.count_distinct("id_viaje").alias("trips")
    )
    return grouped.where(F.col("variants") >= 2)


def dimension_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems in the dimensions that break enrichment, one row per (table, id, issue)."""
    states = read_table(spark, tables_dir, "trip_states")
    locs = read_table(spark, tables_dir, "locations")
    vehicles = read_table(spark, tables_dir, "vehicle_types")

    def repeated(df, table):
        return df.groupBy("id").agg(F.count("*").alias("n")).where(F.col("n") > 1).select(
            F.lit(table).alias("table_name"), "id", F.lit("repeated_id").alias("issue")
        )

    def padded(df, table, col):
        return df.where(F.col(col) != F.regexp_replace(F.col(col), EDGE_SPACE, "")).select(
            F.lit(table).alias("table_name"), "id", F.lit("padded_label").alias("issue")
        )

    def flagged(df, table, cond, issue):
        return df.where(cond).select(F.lit(table).alias("table_name"), "id", F.lit(issue).alias("issue"))

    shared_names = locs.groupBy("nombre").agg(F.count_distinct("id").alias("ids")).where(F.col("ids") > 1)
    shared = locs.join(shared_names, "nombre", "left_semi").select(
        F.lit("locations").alias("table_name"), "id", F.lit("shared_name").alias("issue")
    )
    points = location_points(locs)
    ratings = vehicle_fuel_ratings(vehicles)
    parts = [
        repeated(states, "trip_states"),
        repeated(locs, "locations"),
        repeated(vehicles, "vehicle_types"),
        shared,
        flagged(points, "locations", F.col("lat").isNull(), "bad_lat"),
        flagged(points, "locations", F.col("lon").isNull(), "bad_lon"),
        flagged(ratings, "vehicle_types", F.col("urban_l_per_100km").isNull(), "no_urban_rating"),
        flagged(ratings, "vehicle_types", F.col("highway_l_per_100km").isNull(), "no_highway_rating"),
        padded(states, "trip_states", "descripcion"),
        padded(vehicles, "vehicle_types", "tipo"),
        padded(locs, "locations", "nombre"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def dropped_trips_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip rows the fact build drops, with the first reason that applies."""
    trips = read_table(spark, tables_dir, "trips")
    filled = impute_median(trips, column_medians(trips, IMPUTED_COLUMNS))
    labelled = filled.join(_state_labels(spark, tables_dir), F.col("estado_actual") == F.col("state_key"), "left")
    reason = (
        F.when(F.col("end_date").isNull(), F.lit("no_end"))
        .when(F.col("state_key").isNull(), F.lit("unknown_state"))
        .when(F.col("state") == F.lit(CANCELLED_LABEL), F.lit("cancelled"))
    )
    return labelled.select("id_viaje", reason.alias("reason")).where(F.col("reason").isNotNull())
