"""Replaying a change export as successive monthly batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import parse_change_time
from tripflow.plans.loads import incremental_load
from tripflow.plans.store import FactStore
from tripflow.sources.tables import Dimensions


def change_months(changes: DataFrame) -> list[str]:
    """The yyyy-MM months of readable change times, ascending (one per month)."""
    month = F.date_format(parse_change_time(F.col("last_update")), "yyyy-MM")
    rows = changes.select(month.alias("m")).where(F.col("m").isNotNull()).distinct().collect()
    return sorted(r["m"] for r in rows)


def replay_by_month(store: FactStore, changes: DataFrame, dims: Dimensions, prefix: str = "month") -> DataFrame:
    """Apply each month's change rows as one incremental load, months ascending.

    Each month commits on its own under the batch id ``<prefix>-<yyyy-MM>``,
    so after a stop the replay resumes at the first month not committed.
    """
    month = F.date_format(parse_change_time(F.col("last_update")), "yyyy-MM")
    for m in change_months(changes):
        incremental_load(store, changes.where(month == F.lit(m)), dims, batch_id=f"{prefix}-{m}")
    return store.read()
