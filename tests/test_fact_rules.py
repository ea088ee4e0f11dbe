"""Rules of the fact build on small hand-made trips."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.builders import dims, trip, trips
from tripflow.functions.numeric import round_half_even
from tripflow.functions.times import shift_bucket
from tripflow.operators.cleaning import column_medians
from tripflow.operators.dimensions import vehicle_fuel_ratings
from tripflow.plans.fact import build_fact_trip

INF = math.inf


def build(spark, rows, **kw):
    d = dims(spark, **kw)
    return build_fact_trip(trips(spark, rows), d.trip_states, d.locations, d.vehicle_types)


def measures(spark, **changes):
    out = build(spark, [trip(**changes)]).collect()
    assert len(out) == 1
    r = out[0]
    return r["duration"], r["kilometers_traveled"], r["average_speed"], r["theoretical_consumption"]


@pytest.mark.parametrize(
    "changes,expected",
    [
        ({}, (0.5, 28.79, 57.58, 3.58)),
        ({"tipo_vehiculo": 3.0}, (0.5, 28.79, 57.58, 1.72)),
        ({"end_time": "08:10:00"}, (0.17, 28.79, 172.74, 4.41)),
        ({"start_time": "23:30:00", "end_date": "2023-03-02", "end_time": "00:30:00"}, (1.0, 28.79, 28.79, 3.37)),
        ({"end_time": "07:30:00"}, (-0.5, 28.79, -57.58, 2.75)),
        ({"destino_viaje": 1.0}, (0.5, 0.0, 0.0, 0.0)),
        ({"end_time": "08:00:00"}, (0.0, 28.79, INF, INF)),
        ({"end_time": "08:00:00", "destino_viaje": 1.0}, (0.0, 0.0, None, None)),
        ({"destino_viaje": 77.0}, (0.5, None, None, None)),
        ({"tipo_vehiculo": 9.0}, (0.5, 28.79, 57.58, None)),
        ({"end_time": None}, (None, 28.79, None, None)),
        ({"end_time": "25:10:00"}, (None, 28.79, None, None)),
        ({"end_time": "8:5"}, (None, 28.79, None, None)),
        ({"end_time": "24:00:00"}, (None, 28.79, None, None)),
        ({"end_time": ""}, (None, 28.79, None, None)),
    ],
)
def test_measures(spark, changes, expected):
    assert measures(spark, **changes) == expected


def test_dropped_rows(spark):
    rows = [trip(id_viaje=1, end_date=None), trip(id_viaje=2, estado_actual=5.0), trip(id_viaje=3, estado_actual=9.0), trip(id_viaje=4)]
    assert [r["id_trip"] for r in build(spark, rows).collect()] == [4]


def test_each_row_keeps_its_own_driver(spark):
    rows = [
        trip(id_viaje=1, end_date=None, nombre_chofer="Ana", apellido_chofer="Paz"),
        trip(id_viaje=2, nombre_chofer="Bea", apellido_chofer="Ruiz"),
        trip(id_viaje=3, nombre_chofer="Ciro", apellido_chofer=None),
    ]
    names = {r["id_trip"]: r["name"] for r in build(spark, rows).collect()}
    assert names == {2: "Bea Ruiz", 3: None}


def test_fractional_median_state_is_dropped(spark):
    rows = [trip(id_viaje=1, estado_actual=1.0), trip(id_viaje=2, estado_actual=2.0), trip(id_viaje=3, estado_actual=None)]
    assert column_medians(trips(spark, rows))["estado_actual"] == 1.5
    assert sorted(r["id_trip"] for r in build(spark, rows).collect()) == [1, 2]


def test_shared_location_name_does_not_multiply_trips(spark):
    locs = [(1, "Uno", "-34,5", "-58,5"), (2, "Dos", "-34,7", "-58,3"), (3, "Dos", "-34,9", "-58,1")]
    out = build(spark, [trip(id_viaje=1, destino_viaje=2.0), trip(id_viaje=2, destino_viaje=3.0)], locations=locs).collect()
    assert sorted(r["id_trip"] for r in out) == [1, 2]
    assert {r["id_trip"]: r["kilometers_traveled"] for r in out}[1] == 28.79


def test_ratings_text(spark):
    vehicles = [(1, "A", "7.5 l", "none"), (2, "B", "l / 100 km", None), (3, "C", "10,5 l / 100 km", "-3 l")]
    got = {r["id"]: (r["urban_l_per_100km"], r["highway_l_per_100km"]) for r in vehicle_fuel_ratings(spark.createDataFrame(vehicles, "id long, tipo string, consumo_urbano string, consumo_120kmh string")).collect()}
    assert got == {1: (7.5, None), 2: (100.0, None), 3: (10.0, 3.0)}


def test_half_even_rounding_of_doubles(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (0.575,), (1.015,), (float("inf"),), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_even(F.col("x"))).collect()] == [0.12, 0.55, 0.57, 1.01, INF, None]


def test_shift_boundaries(spark):
    df = spark.createDataFrame([(h,) for h in (6, 7, 13, 14, 18, 19, 22, 23, None)], "h int")
    got = [r[0] for r in df.select(shift_bucket(F.col("h"))).collect()]
    assert got == ["OTRO", "MAÑANA", "MAÑANA", "TARDE", "TARDE", "NOCHE", "NOCHE", "OTRO", "OTRO"]
