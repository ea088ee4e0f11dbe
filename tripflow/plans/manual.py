"""Adding hand-typed trips, with drivers' names as the table already spells them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.names import normal_name_column
from tripflow.operators.joins import bounded_broadcast
from tripflow.operators.quality import over_long_text
from tripflow.plans.loads import add_rows, full_load_rows, published, require_unique_ids
from tripflow.plans.store import FactStore, ensure_checkpoint_dir
from tripflow.schemas import FACT_COLUMNS
from tripflow.sources.tables import Dimensions


def usual_spellings(stored: DataFrame, new: DataFrame) -> DataFrame:
    """(name, usual): for each ``name`` of ``new`` the alike name with most rows in ``stored``.

    Names are alike if only case, spacing or Unicode form tell them apart.  Where
    ``stored`` has none, the rows of ``new`` vote; ties go to the smallest text.  Rows
    are counted per spelling first, so a driver with very many trips is one row.
    """
    votes = lambda rows, rank: rows.where(F.col("name").isNotNull()).groupBy("name").agg((-F.count("*")).alias("votes"), F.lit(rank).alias("rank"))
    spelled = votes(stored, 0).unionByName(votes(new, 1)).withColumn("normal", normal_name_column(F.col("name")))
    usual = spelled.groupBy("normal").agg(F.min(F.struct("rank", "votes", "name"))["name"].alias("usual"))
    return spelled.where(F.col("rank") == 1).select("name", "normal").join(usual, "normal").select("name", "usual")


def add_manual_trips(
    store: FactStore, trips: DataFrame, dims: Dimensions, batch_id: str | None = None, attempts: int = 1
) -> DataFrame:
    """Append hand-typed ``trips`` that the table does not hold; returns the current table.

    They go through the rules of a full load, with medians of their own; then each
    driver's name takes its usual spelling.
    """
    if batch_id and batch_id in store.applied_batches():
        return published(store)
    require_unique_ids(dims)
    ensure_checkpoint_dir(store.spark)
    batch_id = batch_id or f"manual-{uuid.uuid4().hex[:8]}"
    stored = store.read()
    new = full_load_rows(trips, dims).join(stored.select("id_trip"), "id_trip", "left_anti").checkpoint()
    names = usual_spellings(stored, new.where(~over_long_text()))
    named = new.join(bounded_broadcast(names), "name", "left").withColumn("name", F.coalesce("usual", "name")).select(*FACT_COLUMNS)
    staged = store.stage(named, rejected=over_long_text(), loaded_by=batch_id)
    return add_rows(store, staged, "keep", batch_id, attempts)
