"""Taking one batch back out of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.plans.loads import commit_change, published
from tripflow.plans.store import LOADED_BY, FactStore

WITHDRAWN = "withdrawn:"


def _before(store: FactStore, batch_id: str, keys: DataFrame) -> DataFrame:
    """The rows of some trips as they were before a batch, with the load that each came from."""
    log = store.commits()
    at = next(i for i, commit in enumerate(log) if commit["batch_id"] == batch_id)
    return store.rows_with(keys, log[at - 1]["folders"] if at else [])


def withdraw_batch(store: FactStore, batch_id: str, attempts: int = 1) -> DataFrame:
    """Give every trip whose row came from ``batch_id`` the row it had before; returns the current table.

    Trips known only from the batch go; trips that a later load replaced stay as they
    are.  Earlier rows are read from the versions that the loads have left, past
    batches withdrawn before.  A batch that was never loaded, or is withdrawn
    already, changes nothing.  Rows that a batch deleted do not come back.
    """
    done = WITHDRAWN + batch_id
    if batch_id not in store.applied_batches() or done in store.applied_batches():
        return published(store)

    def change():
        bad = store.read_folders(store.folders(), LOADED_BY).where(F.col(LOADED_BY.name) == batch_id).select(store.key)
        rows = _before(store, batch_id, bad)
        for commit in reversed(store.commits()):
            if WITHDRAWN + (commit["batch_id"] or "") in store.applied_batches():
                was = F.col(LOADED_BY.name).eqNullSafe(F.lit(commit["batch_id"]))
                earlier = _before(store, commit["batch_id"], rows.where(was).select(store.key))
                rows = rows.where(~was).unionByName(earlier)
        return store.replacing(store.stage(rows), bad)

    return commit_change(store, change, done, attempts)
