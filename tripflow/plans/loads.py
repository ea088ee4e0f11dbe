"""Full and incremental loads of the fact table.

Full load: medians over the export, latest row per trip, the fact build, rows
with over-long text set aside, constraints checked, one commit.  Incremental
load: the mark is the latest stored change date; only rows changed strictly
after it are transformed (with medians over those rows alone), the latest row
per trip wins, and stored rows of those trips are replaced whole in one
commit.  Both publish the fact table and the hourly report as views.

A load writes only its own rows and the months that hold a trip it replaces.
Loads may run at the same time: with ``attempts`` above 1, one that finds another
writer's commit in its way builds on that version and tries again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.cleaning import column_medians, impute_median, newer_than_mark, with_changed_at
from tripflow.operators.dedup import latest_per_key, mark_repeats
from tripflow.operators.enrich import join_state
from tripflow.operators.joins import bounded_broadcast
from tripflow.operators.quality import FactConstraintError, fact_constraint_violations, over_long_text
from tripflow.plans.fact import build_fact_trip
from tripflow.plans.reports import publish_views
from tripflow.plans.store import LOADED_BY, ConcurrentLoadError, FactStore, Staged
from tripflow.schemas import CANCELLED_LABEL, FACT_COLUMNS, IMPUTED_COLUMNS
from tripflow.sources.tables import Dimensions

NO_MARK = dt.date(1900, 1, 1)
#: What a load does about trips that the table already holds: refuse to load, keep the
#: stored rows, replace them, or replace the whole table.
Stored = Literal["refuse", "keep", "replace", "reload"]


def published(store: FactStore) -> DataFrame:
    """The current table, with its views brought up to date in case a load stopped before it did so."""
    table = store.read()
    if store.public:
        publish_views(table)
    return table


def _latest_of_repeats(marked: DataFrame, key: str) -> DataFrame:
    """The latest row per key; only rows marked ``repeated`` can share theirs, so only they are shuffled."""
    repeated = marked.where("repeated").drop("repeated")
    return marked.where("NOT repeated").drop("repeated").unionByName(latest_per_key(repeated, key, ["changed_at"]))


def latest_raw_rows(trips: DataFrame) -> DataFrame:
    """One raw row per id_viaje: latest change time, then the other columns."""
    marked = mark_repeats(with_changed_at(trips), ["id_viaje"], "repeated")
    return _latest_of_repeats(marked, "id_viaje").drop("changed_at")


def full_load_rows(trips: DataFrame, dims: Dimensions, keep: tuple[str, ...] = (), **options: bool) -> DataFrame:
    """Fact rows of a full load before constraints: one per trip key; ``keep`` and ``options`` as in the fact build."""
    medians = column_medians(trips, IMPUTED_COLUMNS)
    latest = latest_raw_rows(impute_median(trips, medians))
    return build_fact_trip(
        latest, dims.trip_states, dims.locations, dims.vehicle_types, medians=medians, keep=keep, **options
    )


def check_constraints(rows: DataFrame, stored: DataFrame | None, keys_unique: bool = False) -> None:
    """Refuse (raise) when a key is null, repeated or, given ``stored``, already stored.

    ``keys_unique`` says the rows were reduced to one per key by construction;
    the repeated-key check, a shuffle of every key, is then skipped.  The null
    check is a filtered scan and the stored check a semi join.
    """
    if keys_unique:
        nulls = rows.where(F.col("id_trip").isNull()).limit(1).count()
        clash = [] if stored is None else rows.select("id_trip").join(stored.select("id_trip"), "id_trip", "left_semi").limit(5).collect()
        if nulls or clash:
            raise FactConstraintError(f"fact rows break constraints: null keys {bool(nulls)}, stored keys {[r[0] for r in clash]}")
        return
    bad = fact_constraint_violations(rows, stored_keys=stored, text_columns=[]).limit(5).collect()
    if bad:
        raise FactConstraintError(f"fact rows break constraints: {[tuple(r) for r in bad]}")


def require_unique_ids(dims: Dimensions) -> None:
    """Refuse (raise) dimensions in which an id occurs twice, as each trip of that id would be doubled."""
    names = ("trip_states", "locations", "vehicle_types")
    ids = reduce(DataFrame.unionByName, (getattr(dims, n).select(F.lit(n).alias("name"), "id") for n in names))
    repeated = ids.where(F.col("id").isNotNull()).groupBy("name", "id").count().where("count > 1").orderBy("name", "id").limit(5).collect()
    if repeated:
        raise FactConstraintError(f"dimensions have repeated ids: {[(r['name'], r['id']) for r in repeated]}")


def commit_change(store: FactStore, change: Callable[[], tuple[Staged, list[str]] | None], batch_id: str, attempts: int) -> DataFrame:
    """Commit what ``change`` stages (and the folders it drops), built anew if another writer comes first.

    Nothing is committed if ``change`` returns None, or once the table holds the
    batch, as after a second run of the same load.
    """
    for left in reversed(range(attempts)):
        change_now = change()
        if change_now is None:
            break
        staged, drop = change_now
        try:
            store.commit(staged, batch_id, drop=drop)
            break
        except ConcurrentLoadError:
            # The store knows the other writer's version by now.
            if not left:
                raise
            if batch_id in store.applied_batches():
                break
    return published(store)


def add_rows(store: FactStore, staged: Staged, stored: Stored, batch_id: str, attempts: int = 1) -> DataFrame:
    """Commit staged rows, one per trip, dealing with trips that the table holds as ``stored`` says.

    Refuses a null key always.  Only months that hold a trip to be replaced are
    written again.
    """
    rows = store.staged_rows(staged)
    check_constraints(rows, None, keys_unique=True)

    def change() -> tuple[Staged, list[str]]:
        if stored == "reload":
            return staged, store.folders()
        if stored == "replace":
            return store.replacing(staged)
        if stored == "refuse":
            check_constraints(rows, store.read() if store.current() else None, keys_unique=True)
        elif store.holding(bounded_broadcast(rows.select("id_trip"))):
            new = store.read_folders(staged.folders, LOADED_BY).join(store.read().select("id_trip"), "id_trip", "left_anti")
            return Staged(store.stage(new).folders, staged.rejects), []
        return staged, []

    return commit_change(store, change, batch_id, attempts)


def full_load(
    store: FactStore,
    trips: DataFrame,
    dims: Dimensions,
    batch_id: str | None = None,
    stored: Stored = "refuse",
    attempts: int = 1,
) -> DataFrame:
    """Initial load of ``trips`` into ``store``; returns the committed table.

    Over-long text rows are kept apart as the version's rejects.  The write is
    refused, leaving the table as it was, if a key is null or, unless ``stored``
    says what to do with it, already stored.  ``stored="reload"`` replaces the whole
    table in one commit.
    """
    if batch_id and batch_id in store.applied_batches():
        return published(store)
    require_unique_ids(dims)
    batch_id = batch_id or f"full-{uuid.uuid4().hex[:8]}"
    # One row per trip key and unique dimension ids: keys cannot repeat.
    staged = store.stage(full_load_rows(trips, dims), rejected=over_long_text(), loaded_by=batch_id, dealt=True)
    return add_rows(store, staged, stored, batch_id, attempts)


def high_water_mark(fact: DataFrame) -> dt.date:
    """Greatest stored last_update; 1900-01-01 for an empty table."""
    mark = fact.agg(F.max("last_update")).collect()[0][0]
    return mark if mark is not None else NO_MARK


def incremental_rows(newer: DataFrame, dims: Dimensions) -> DataFrame:
    """Fact rows of the changes newer than the mark: one per trip, medians over these changes alone."""
    medians = column_medians(newer, IMPUTED_COLUMNS)
    marked = mark_repeats(with_changed_at(newer), ["id_viaje"], "repeated")
    built = build_fact_trip(
        marked, dims.trip_states, dims.locations, dims.vehicle_types, medians=medians, keep=("changed_at", "repeated")
    )
    return _latest_of_repeats(built, "id_trip").select(*FACT_COLUMNS)


def current_rows(trips: DataFrame, changes: DataFrame, dims: Dimensions) -> DataFrame:
    """The rows that a full load of ``trips`` and then an incremental load of ``changes`` give, without writing a table."""
    stored = full_load_rows(trips, dims).where(~over_long_text())
    newer = newer_than_mark(changes, dt.datetime.combine(high_water_mark(stored), dt.time()))
    if newer.isEmpty():
        return stored
    kept = incremental_rows(newer, dims)
    return stored.join(kept.select("id_trip"), "id_trip", "left_anti").unionByName(kept)


@dataclass
class IncrementalPlan:
    target: DataFrame  # T, the table before the load
    mark: dt.date
    newer: DataFrame  # raw batch rows changed after the mark
    kept: DataFrame | None = None  # B: one fact row per trip
    staged: Staged | None = None  # where B is written
    cancelled: DataFrame | None = None  # keys whose latest newer row is cancelled (when applied)


def cancelled_keys(newer: DataFrame, dims: Dimensions) -> DataFrame:
    """Trip keys (as ``id_trip``) whose latest newer raw row is in state exactly ``cancelado``."""
    latest = latest_raw_rows(newer)
    labelled = join_state(latest, dims.trip_states)
    return labelled.where(F.col("state") == F.lit(CANCELLED_LABEL)).select(F.col("id_viaje").alias("id_trip")).distinct()


def plan_incremental(
    store: FactStore,
    batch: DataFrame,
    dims: Dimensions,
    batch_id: str | None = None,
    inclusive: bool = False,
    apply_cancellations: bool = False,
) -> IncrementalPlan:
    """What an incremental load decides; B is written beside the table, which stays as it is."""
    target = store.read()
    mark = high_water_mark(target)
    newer = newer_than_mark(batch, dt.datetime.combine(mark, dt.time()), inclusive=inclusive)
    if newer.isEmpty():
        return IncrementalPlan(target, mark, newer)
    staged = store.stage(incremental_rows(newer, dims), loaded_by=batch_id)
    cancelled = cancelled_keys(newer, dims) if apply_cancellations else None
    return IncrementalPlan(target, mark, newer, store.staged_rows(staged), staged, cancelled)


def incremental_load(
    store: FactStore,
    batch: DataFrame,
    dims: Dimensions,
    batch_id: str | None = None,
    inclusive: bool = False,
    apply_cancellations: bool = False,
    attempts: int = 1,
) -> DataFrame:
    """Upsert ``batch`` behind the high-water mark; returns the current table.

    A batch id already in the commit log is skipped, so a restarted load
    never applies a batch twice.  Nothing newer leaves the table untouched.
    A stored trip whose newer rows are all cancelled keeps its old row, unless
    ``apply_cancellations`` deletes it.  ``inclusive`` also takes rows changed
    exactly at the mark.  Files of months without a replaced trip stay in place.
    """
    if batch_id and batch_id in store.applied_batches():
        return published(store)
    require_unique_ids(dims)
    batch_id = batch_id or f"batch-{uuid.uuid4().hex[:8]}"

    def change() -> tuple[Staged, list[str]] | None:
        plan = plan_incremental(store, batch, dims, batch_id, inclusive, apply_cancellations)
        return None if plan.staged is None else store.replacing(plan.staged, plan.cancelled)

    return commit_change(store, change, batch_id, attempts)
