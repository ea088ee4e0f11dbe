"""Loads that must neither lose, double nor hide trips: empty exports, second writers, changed or repeated dimensions, stops."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.builders import LOCATIONS, dims, trip, trips
from tripflow.operators.quality import FactConstraintError
from tripflow.plans import loads
from tripflow.plans.storage import folders_in
from tripflow.plans.store import ConcurrentLoadError, FactStore, Staged, new_work_dir
from tripflow.functions.times import parse_change_time, parse_datetime
from tripflow.streaming.states import latest_versions_store, run_latest_versions_stream


@pytest.fixture
def store(spark):
    return FactStore(spark, new_work_dir(spark, f"test-{uuid.uuid4().hex[:6]}"))


def keys(df):
    return sorted(r["id_trip"] for r in df.collect())


@pytest.mark.parametrize("rows", [[], [trip(id_viaje=1, estado_actual=5.0)]], ids=["no rows", "all cancelled"])
def test_a_load_without_surviving_rows_leaves_a_usable_table(spark, store, rows):
    empty = loads.full_load(store, trips(spark, rows), dims(spark))
    assert keys(empty) == [] and loads.high_water_mark(store.read()) == dt.date(1900, 1, 1)
    again = FactStore(spark, store.root)
    assert keys(loads.incremental_load(again, trips(spark, [trip(id_viaje=2)]), dims(spark))) == [2]


def test_the_later_of_two_writers_is_refused_and_loses_nothing(spark, store):
    loads.full_load(store, trips(spark, [trip(id_viaje=1, last_update="2023-03-09")]), dims(spark))
    other = FactStore(spark, store.root)
    other.read()
    loads.incremental_load(store, trips(spark, [trip(id_viaje=2, last_update="2023-03-12")]), dims(spark))
    batch = trips(spark, [trip(id_viaje=3, last_update="2023-03-13")])
    with pytest.raises(ConcurrentLoadError):
        loads.incremental_load(other, batch, dims(spark))
    assert keys(FactStore(spark, store.root).read()) == [1, 2]
    assert keys(loads.incremental_load(other, batch, dims(spark))) == [1, 2, 3]


def test_repeated_dimension_ids_are_refused_before_any_write(spark, store):
    with pytest.raises(FactConstraintError, match="locations"):
        loads.full_load(store, trips(spark, [trip(id_viaje=1)]), dims(spark, locations=[*LOCATIONS, LOCATIONS[0]]))
    assert store.current() is None


def test_a_rerun_publishes_the_report_that_a_stop_left_old(spark, store, monkeypatch):
    loads.full_load(store, trips(spark, [trip(id_viaje=1, last_update="2023-03-09")]), dims(spark), batch_id="a")
    batch = trips(spark, [trip(id_viaje=2, last_update="2023-03-12")])

    def stop(table):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(loads, "publish_views", stop)
        loads.incremental_load(store, batch, dims(spark), batch_id="b")
    loads.incremental_load(FactStore(spark, store.root), batch, dims(spark), batch_id="b")
    assert spark.table("vw_trip_by_hour").agg(F.sum("cantidad_viajes")).first()[0] == 2


def test_distances_follow_a_rewritten_location_table(spark):
    path = new_work_dir(spark, "locations")
    km = []
    for lat in ("-34,600000", "-36,600000"):
        moved = [(row[0], row[1], lat, row[3]) if i == 0 else row for i, row in enumerate(LOCATIONS)]
        dims(spark, locations=moved).locations.write.mode("overwrite").parquet(path)
        current = dims(spark)
        at_path = type(current)(current.trip_states, spark.read.parquet(path), current.vehicle_types)
        rows = trips(spark, [trip(id_viaje=1, origen_viaje=float(LOCATIONS[0][0]), destino_viaje=float(LOCATIONS[1][0]))])
        km.append(loads.full_load_rows(rows, at_path).first()["kilometers_traveled"])
    assert abs(km[0] - km[1]) > 100


def test_times_followed_by_a_line_break_are_not_read(spark):
    rows = spark.createDataFrame([("2023-03-09 10:00:00\n", "2023-03-09\n")], "t string, d string")
    assert tuple(rows.select(parse_datetime(F.col("t")), parse_change_time(F.col("d"))).first()) == (None, None)


def test_more_replaced_trips_than_one_broadcast_takes(spark, store, monkeypatch):
    monkeypatch.setattr("tripflow.plans.store.BROADCAST_MAX_ROWS", 3)
    days = [f"2023-{1 + i % 4:02d}-05" for i in range(40)]
    first = [trip(id_viaje=i, start_date=day, end_date=day) for i, day in enumerate(days)]
    loads.full_load(store, trips(spark, first), dims(spark))
    again = [trip(id_viaje=i, nombre_chofer="Eva", last_update="2023-06-01") for i in range(0, 60, 3)]
    table = loads.incremental_load(store, trips(spark, again), dims(spark))
    assert {r["id_trip"]: r["name"] for r in table.collect()} == {
        i: "Eva Paz" if i % 3 == 0 else "Ana Paz" for i in [*range(40), *range(42, 60, 3)]
    }
    assert table.count() == 46
    plans = []
    monkeypatch.setattr(type(store), "stage", lambda self, rows, **_: plans.append(rows) or Staged((), ()))
    store.replacing(Staged(tuple(store.folders()), ()))
    assert len(plans) > 1


def test_a_late_version_never_replaces_a_later_one_and_no_other_state_is_kept(spark):
    root = new_work_dir(spark, "states")
    snapshot = latest_versions_store(spark, f"{root}/latest")
    first = [trip(id_viaje=1, last_update="2023-03-09"), trip(id_viaje=2, last_update="2023-03-09")]
    late = [trip(id_viaje=1, estado_actual=2.0, last_update="2023-03-08"), trip(id_viaje=2, estado_actual=3.0, last_update="2023-03-10")]
    for delivery in (first, late):
        trips(spark, delivery).write.mode("append").parquet(f"{root}/landing")
        run_latest_versions_stream(spark, f"{root}/landing", snapshot, f"{root}/checkpoint")
    assert {r["id_viaje"]: r["estado_actual"] for r in snapshot.read().collect()} == {1: 1.0, 2: 3.0}
    assert "state" not in folders_in(spark, f"{root}/checkpoint")
