"""Loads at the same time, corrected dimensions, hand-typed names, withdrawn batches and delivered dimension files."""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.builders import  dims, trip, trips
from tripflow.operators.quality import FactConstraintError
from tripflow.plans import loads
from tripflow.plans.manual import add_manual_trips
from tripflow.plans.replay import replay_by_month
from tripflow.plans.storage import write_once
from tripflow.plans.store import FactStore, new_work_dir
from tripflow.plans.withdrawal import withdraw_batch
from tripflow.sources.dimension_files import dimensions_from_files
from tripflow.sources.trip_files import split_fields


def new_store(spark):
    return FactStore(spark, new_work_dir(spark, f"test-{uuid.uuid4().hex[:6]}"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_of_many_writers_of_one_record_exactly_one_succeeds(spark):
    root = new_work_dir(spark, f"race-{uuid.uuid4().hex[:6]}")
    with ThreadPoolExecutor(16) as pool:
        for version in range(20):
            won = list(pool.map(lambda k: write_once(spark, f"{root}/{version}.json", str(k)), range(16)))
            assert sum(won) == 1 and spark.read.text(f"{root}/{version}.json").first()[0] == str(won.index(True))


def test_loads_at_the_same_time_build_on_each_other(spark):
    store, places = new_store(spark), dims(spark)
    load = lambda k: loads.full_load(FactStore(spark, store.root), trips(spark, [trip(id_viaje=k), trip(id_viaje=99)]), places, f"l{k}", "keep", 20)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(load, range(4)))
    assert sorted(r.id_trip for r in FactStore(spark, store.root).read().collect()) == [0, 1, 2, 3, 99]


def test_a_small_batch_leaves_other_months_in_place(spark):
    store, places = new_store(spark), dims(spark)
    month = lambda k, m, **kw: trip(id_viaje=k, start_date=f"2023-{m:02}-01", end_date=f"2023-{m:02}-01", **kw)
    loads.full_load(store, trips(spark, [month(k, 1 + k % 4) for k in range(12)]), places)
    before = set(store.folders())
    loads.incremental_load(store, trips(spark, [month(1, 3, last_update="2023-09-01"), month(50, 7, last_update="2023-09-01")]), places)
    gone = {f.rsplit("=", 1)[1] for f in before - set(store.folders())}
    assert gone == {"2023-02"} and store.read().count() == 13


def test_a_withdrawn_month_leaves_what_the_others_brought(spark):
    places = dims(spark)
    base = trips(spark, [trip(id_viaje=k, last_update="2024-10-01") for k in (1, 2, 3)])
    change = lambda k, month, name: trip(id_viaje=k, last_update=f"2024-{month}-05", nombre_chofer=name)
    changes = [change(1, 11, "Nov"), change(1, 12, "Dec"), change(2, 12, "Dec"), change(4, 12, "Dec"), change(3, 11, "Nov")]
    changes += [trip(id_viaje=2, last_update="2025-01-05", nombre_chofer="Jan")]

    def replayed(kept):
        store = new_store(spark)
        loads.full_load(store, base, places)
        replay_by_month(store, trips(spark, kept), places)
        return store

    store = replayed(changes)
    without = lambda *months: rows(replayed([c for c in changes if c[-1][:7] not in months]).read())
    assert rows(withdraw_batch(store, "month-2024-12")) == without("2024-12")
    assert rows(withdraw_batch(store, "month-2024-12")) == rows(withdraw_batch(store, "month-2020-01")) == without("2024-12")
    assert rows(withdraw_batch(store, "month-2024-11")) == without("2024-12", "2024-11")


def test_typed_names_take_their_usual_spelling(spark):
    # Names are made up; each driver is spelled in several ways.
    driver = lambda k, given, name="Paz": trip(id_viaje=k, nombre_chofer=given, apellido_chofer=name)
    store = new_store(spark)
    loads.full_load(store, trips(spark, [driver(1, "José"), driver(2, "José"), driver(3, "JOSÉ"), driver(4, "EVA"), driver(5, "Eva")]), dims(spark))
    typed = [driver(1, "Other"), driver(10, " josé "), driver(11, "eva"), driver(12, "NEW"), driver(13, "new"), driver(14, "new"), driver(15, None)]
    table = add_manual_trips(store, trips(spark, typed), dims(spark), "typed")
    names = {r.id_trip: r.name for r in table.where(F.col("id_trip") >= 10).collect()}
    assert names == {10: "José Paz", 11: "EVA Paz", 12: "new Paz", 13: "new Paz", 14: "new Paz", 15: None}
    assert table.count() == 11 and table.where("id_trip = 1").first()["name"] == "José Paz"


def files(spark, changes=()):
    # Made-up deliveries; the later places file has its columns in another order and a total line.
    given = {
        ("estados_a", 1): ["﻿id;descripcion\r", "1;completo"],
        ("locaciones_a", 1): ["id;nombre;lat;long", "1;Old;-34,5;-58,5"],
        ("locaciones_b", 2): ["nombre;id;long;lat\r", '"A; B ";1;-58,5;-34,5\r', "Total;;1;"],
        ("tipo_vehiculos_a", 1): ["id;consumo a 120km/hr;consumo urbano;tipo", "1;14 l;11 l;Van"],
    } | dict(changes)
    lines = [(name, n + 1, text, dt.datetime(2024, 1, day)) for (name, day), texts in given.items() for n, text in enumerate(texts)]
    return spark.createDataFrame(lines, "file_name string, line_no long, line string, received_at timestamp_ntz")


def test_dimensions_come_from_their_latest_files(spark):
    found = dimensions_from_files(spark, files(spark), new_store(spark).root)
    assert rows(found.locations) == [(1, "A; B ", "-34,5", "-58,5")]
    assert rows(found.vehicle_types) == [(1, "Van", "11 l", "14 l")]


def test_files_without_a_column_or_with_repeated_ids_are_refused(spark):
    short = files(spark, {("estados_b", 3): ["id;label", "1;x"]})
    with pytest.raises(ValueError, match="descripcion"):
        dimensions_from_files(spark, short, new_store(spark).root)
    twice = dimensions_from_files(spark, files(spark, {("estados_b", 3): ["id;descripcion", "1;x", "1;y"]}), new_store(spark).root)
    with pytest.raises(FactConstraintError, match="trip_states"):
        loads.full_load(new_store(spark), trips(spark, [trip()]), twice)


def test_a_quote_without_a_partner_encloses_the_rest(spark):
    lines = {'1;"a;b;c': ["1", "a;b;c"], ';"x;y";': ["", "x;y", ""], "": [""], 'a"b;"c;d': ["ab;c", "d"]}
    found = spark.createDataFrame([(x,) for x in lines], "line string").select("line", split_fields(F.col("line")).alias("f")).collect()
    assert {r.line: r.f for r in found} == lines


def test_a_large_batch_is_withdrawn_without_a_shuffle_of_whole_rows(spark, monkeypatch):
    monkeypatch.setattr("tripflow.plans.store.BROADCAST_MAX_ROWS", 2)
    store, places = new_store(spark), dims(spark)
    before = rows(loads.full_load(store, trips(spark, [trip(id_viaje=k, last_update="2024-10-01") for k in range(5)]), places))
    again = [trip(id_viaje=k, last_update="2024-11-05", nombre_chofer="Nov") for k in range(1, 8)]
    assert rows(loads.incremental_load(store, trips(spark, again), places, "b")) != before
    stage, plans = type(store).stage, []
    plan_of = lambda df: df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(type(store), "stage", lambda self, df, **kw: plans.append(plan_of(df)) or stage(self, df, **kw))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert rows(withdraw_batch(store, "b")) == before
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plans and not any("SortMergeJoin" in plan for plan in plans)


def test_many_small_files_of_a_month_are_put_together_without_a_shuffle(spark, monkeypatch):
    store, places = new_store(spark), dims(spark)
    scattered = loads.full_load_rows(trips(spark, [trip(id_viaje=k) for k in range(48)]), places).repartition(12)
    store.commit(store.stage(scattered, dealt=True))
    assert len(store.read().inputFiles()) == 12
    frame_type = type(spark.range(1))
    hint, dealt = frame_type.hint, []
    monkeypatch.setattr(frame_type, "hint", lambda df, name, *rest: dealt.append(name) or hint(df, name, *rest))
    table = loads.incremental_load(store, trips(spark, [trip(id_viaje=1, last_update="2023-09-01", nombre_chofer="Eva")]), places)
    assert sorted((r.id_trip, r.name) for r in table.collect()) == [(k, "Eva Paz" if k == 1 else "Ana Paz") for k in range(48)]
    # Two tasks read the month's files; the new row has a file of its own and is the only one dealt out.
    assert len(table.inputFiles()) == 3 and dealt.count("rebalance") == 1
