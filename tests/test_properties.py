"""Properties that must hold on the real tables, and the shape of the fact plan."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tripflow.jobs import core, profile
from tripflow.operators.dimensions import route_distances
from tripflow.plans.fact import build_fact_trip
from tripflow.sources.tables import read_dimensions, read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_distance_is_symmetric_and_zero_on_the_diagonal(spark, sf0001):
    km = route_distances(read_table(spark, sf0001, "locations"))
    back = km.select(F.col("origin_id").alias("destination_id"), F.col("destination_id").alias("origin_id"), F.col("km").alias("back"))
    joined = km.join(back, ["origin_id", "destination_id"])
    assert joined.where(F.abs(F.col("km") - F.col("back")) > 1e-9).count() == 0
    assert km.where((F.col("origin_id") == F.col("destination_id")) & (F.col("km") != 0)).count() == 0


def test_fact_rows_ignore_partitioning(spark, sf0001):
    dims = read_dimensions(spark, sf0001)
    trips = read_table(spark, sf0001, "trips")
    a = build_fact_trip(trips, dims.trip_states, dims.locations, dims.vehicle_types)
    b = build_fact_trip(trips.repartition(7, "nombre_chofer"), dims.trip_states, dims.locations, dims.vehicle_types)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_loaded_keys_are_unique(spark, sf0001):
    for table in (core.full_load(spark, sf0001), core.incremental_load(spark, sf0001)):
        assert table.count() == table.select("id_trip").distinct().count()


def test_bin_counts_sum_to_non_null_count(spark, sf0001):
    cleaned_counts = {r["column_name"]: r["count"] for r in profile.describe_numeric(spark, sf0001).collect()}
    sums = {r["column_name"]: r["total"] for r in profile.histogram_fixed(spark, sf0001).groupBy("column_name").agg(F.sum("count").alias("total")).collect()}
    assert sums == {c: n for c, n in cleaned_counts.items() if c != "id_viaje"}
    raw = read_table(spark, sf0001, "trips")
    auto = {r["column_name"]: r["total"] for r in profile.histogram_auto(spark, sf0001).groupBy("column_name").agg(F.sum("count").alias("total")).collect()}
    assert auto == {c: raw.where(F.col(c).isNotNull()).count() for c in ("destino_viaje", "estado_actual", "tipo_vehiculo")}


def test_fact_plan_broadcasts_dimensions_and_runs_no_python(spark, sf0001):
    text = plan_text(core.build_fact_trip(spark, sf0001))
    assert "BroadcastHashJoin" in text
    for node in ("SortMergeJoin", "ShuffledHashJoin", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert node not in text
    assert "PushedFilters: [IsNotNull(end_date)]" in text


def test_distinct_route_path_equals_route_matrix_path(spark, sf0001, monkeypatch):
    import tripflow.operators.enrich as enrich

    dims = read_dimensions(spark, sf0001)
    trips = read_table(spark, sf0001, "trips")
    matrix = build_fact_trip(trips, dims.trip_states, dims.locations, dims.vehicle_types)
    expected = matrix.collect()
    monkeypatch.setattr(enrich, "ROUTE_TABLE_MAX_ROWS", 1)
    distinct = build_fact_trip(trips, dims.trip_states, dims.locations, dims.vehicle_types)
    got = distinct.collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, expected), key=repr)
    assert distinct.where(F.col("kilometers_traveled") > 100).count() == sum(
        1 for r in expected if r["kilometers_traveled"] is not None and r["kilometers_traveled"] > 100
    )
