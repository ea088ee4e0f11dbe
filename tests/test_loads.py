"""Full and incremental loads on small tables, including stops and restarts."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from tests.builders import dims, trip, trips
from tripflow.operators.quality import FactConstraintError
from tripflow.plans import loads
from tripflow.plans.store import FactStore, new_work_dir


@pytest.fixture
def store(spark):
    return FactStore(spark, new_work_dir(spark, f"test-{uuid.uuid4().hex[:6]}"))


def loaded(spark, store):
    """Target holding trips 1 and 2, mark 2023-03-10."""
    base = [trip(id_viaje=1, last_update="2023-03-09"), trip(id_viaje=2, last_update="2023-03-10")]
    loads.full_load(store, trips(spark, base), dims(spark), batch_id="base")
    return store


def keys(df):
    return sorted(r["id_trip"] for r in df.collect())


def by_key(df):
    return {r["id_trip"]: r for r in df.collect()}


def upsert(spark, store, rows, **kw):
    return loads.incremental_load(store, trips(spark, rows), dims(spark), **kw)


def test_mark(spark, store):
    assert loads.high_water_mark(store.read()) == dt.date(1900, 1, 1)
    loaded(spark, store)
    assert loads.high_water_mark(store.read()) == dt.date(2023, 3, 10)


def test_months_written_again_are_not_shuffled(spark, store, monkeypatch):
    frame_type = type(loaded(spark, store).read())
    hint, dealt = frame_type.hint, []
    monkeypatch.setattr(frame_type, "hint", lambda df, name, *rest: dealt.append(name) or hint(df, name, *rest))
    out = by_key(upsert(spark, store, [trip(id_viaje=1, last_update="2023-03-11")]))
    assert sorted(out) == [1, 2] and out[1]["last_update"] == dt.date(2023, 3, 11)
    # Only the new row is dealt out by month.
    assert dealt.count("rebalance") == 1


def test_a_full_load_is_not_shuffled_to_be_written(spark, store, monkeypatch):
    frame_type = type(spark.range(1))
    hint, dealt = frame_type.hint, []
    monkeypatch.setattr(frame_type, "hint", lambda df, name, *rest: dealt.append(name) or hint(df, name, *rest))
    assert keys(loaded(spark, store).read()) == [1, 2]
    assert "rebalance" not in dealt


def test_insert_replace_and_ignore(spark, store):
    loaded(spark, store)
    out = upsert(
        spark,
        store,
        [
            trip(id_viaje=3, last_update="2023-03-11"),
            trip(id_viaje=1, last_update="2023-03-11", apellido_chofer=None),
            trip(id_viaje=4, last_update="2023-03-09"),
            trip(id_viaje=5, last_update="2023-03-10"),
            trip(id_viaje=6, last_update="2023-03-10 09:00:00"),
        ],
    )
    rows = by_key(out)
    assert sorted(rows) == [1, 2, 3, 6]
    assert rows[1]["name"] is None
    assert rows[6]["last_update"] == dt.date(2023, 3, 10)


def test_inclusive_mark(spark, store):
    loaded(spark, store)
    out = upsert(spark, store, [trip(id_viaje=5, last_update="2023-03-10")], inclusive=True)
    assert keys(out) == [1, 2, 5]


def test_cancelled_change_keeps_old_row(spark, store):
    loaded(spark, store)
    out = upsert(spark, store, [trip(id_viaje=2, last_update="2023-03-11", estado_actual=5.0)])
    assert by_key(out)[2]["state"] == "completo"


def test_cancellation_deletes_when_applied(spark, store):
    loaded(spark, store)
    out = upsert(spark, store, [trip(id_viaje=2, last_update="2023-03-11", estado_actual=5.0)], apply_cancellations=True)
    assert keys(out) == [1]


def test_latest_change_wins(spark, store):
    loaded(spark, store)
    out = upsert(
        spark,
        store,
        [trip(id_viaje=1, last_update="2023-03-11", nombre_chofer="Old"), trip(id_viaje=1, last_update="2023-03-12", nombre_chofer="New")],
    )
    assert by_key(out)[1]["name"] == "New Paz"


def test_empty_batch_leaves_table(spark, store):
    loaded(spark, store)
    before = len(store.commits())
    out = upsert(spark, store, [])
    assert keys(out) == [1, 2] and len(store.commits()) == before


def test_nothing_newer_leaves_table(spark, store):
    loaded(spark, store)
    before = len(store.commits())
    upsert(spark, store, [trip(id_viaje=9, last_update="2023-03-01")])
    assert len(store.commits()) == before


def test_full_load_refuses_stored_keys(spark, store):
    loaded(spark, store)
    with pytest.raises(FactConstraintError):
        loads.full_load(store, trips(spark, [trip(id_viaje=1)]), dims(spark))
    assert keys(store.read()) == [1, 2]


def test_full_load_keeps_latest_row_and_rejects_long_text(spark, store):
    rows = [
        trip(id_viaje=1, last_update="2023-03-01", estado_actual=1.0),
        trip(id_viaje=1, last_update="2023-03-02", estado_actual=5.0),
        trip(id_viaje=2, apellido_chofer="x" * 300),
        trip(id_viaje=3),
        trip(id_viaje=3),
    ]
    out = loads.full_load(store, trips(spark, rows), dims(spark))
    assert keys(out) == [3]


def test_restart_after_stop_before_commit(spark, store):
    loaded(spark, store)
    batch = trips(spark, [trip(id_viaje=3, last_update="2023-03-11"), trip(id_viaje=1, last_update="2023-03-12", nombre_chofer="Eva")])
    plan = loads.plan_incremental(store, batch, dims(spark))
    store.replacing(plan.staged)  # the run stops here, before its commit
    assert keys(store.read()) == [1, 2]
    once = loads.incremental_load(store, batch, dims(spark), batch_id="b1")
    again = loads.incremental_load(store, batch, dims(spark), batch_id="b1")
    assert keys(once) == keys(again) == [1, 2, 3]
    assert by_key(again)[1]["name"] == "Eva Paz"
    assert [c["batch_id"] for c in store.commits()] == ["base", "b1"]


def test_replaying_fact_rows_is_idempotent(spark, store):
    loaded(spark, store)
    batch = trips(spark, [trip(id_viaje=3, last_update="2023-03-11")])
    first = sorted(map(tuple, upsert(spark, store, batch.collect()).collect()))
    second = sorted(map(tuple, upsert(spark, store, batch.collect()).collect()))
    assert first == second


def test_constraint_check_refuses_null_and_repeated_keys(spark):
    from tripflow.schemas import FACT_SCHEMA

    def rows(*keys):
        return spark.createDataFrame([(k,) + (None,) * 11 for k in keys], FACT_SCHEMA)

    loads.check_constraints(rows(1, 2), None)
    with pytest.raises(FactConstraintError):
        loads.check_constraints(rows(1, 1), None)
    with pytest.raises(FactConstraintError):
        loads.check_constraints(rows(1, None), None, keys_unique=True)
    with pytest.raises(FactConstraintError):
        loads.check_constraints(rows(3), rows(3, 4), keys_unique=True)
