"""Data-quality checks: fact constraints, dimension problems, orphans, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.schemas import FACT_TEXT_COLUMNS, FACT_TEXT_LIMIT


def fact_constraint_violations(
    fact: DataFrame,
    stored_keys: DataFrame | None = None,
    key: str = "id_trip",
    text_columns: list[str] = FACT_TEXT_COLUMNS,
    limit: int = FACT_TEXT_LIMIT,
) -> DataFrame:
    """(id_trip, rule, detail) for each broken constraint of a fact table.

    Rules: ``null_key``; ``repeated_key`` (detail: rows with the key);
    ``too_long_<column>`` (detail: greatest length over the limit) and, when
    ``stored_keys`` is given, ``stored_key`` for keys already in the target.
    One grouped pass over the keys; partial aggregation absorbs hot keys.
    """
    per_key = fact.groupBy(key).agg(
        F.count("*").alias("n"),
        *[F.max(F.length(c)).alias(f"len_{c}") for c in text_columns],
    )
    rules = [
        F.when(F.col(key).isNull(), F.struct(F.lit("null_key").alias("rule"), F.lit(None).cast("long").alias("detail"))),
        F.when(
            F.col(key).isNotNull() & (F.col("n") > 1),
            F.struct(F.lit("repeated_key").alias("rule"), F.col("n").cast("long").alias("detail")),
        ),
    ] + [
        F.when(
            F.col(f"len_{c}") > limit,
            F.struct(F.lit(f"too_long_{c}").alias("rule"), F.col(f"len_{c}").cast("long").alias("detail")),
        )
        for c in text_columns
    ]
    found = per_key.select(key, F.explode(F.filter(F.array(*rules), lambda r: r.isNotNull())).alias("v")).select(
        key, "v.rule", "v.detail"
    )
    if stored_keys is not None:
        clash = (
            fact.select(key)
            .join(stored_keys.select(key), key, "left_semi")
            .groupBy(key)
            .agg(F.count("*").alias("detail"))
            .select(key, F.lit("stored_key").alias("rule"), F.col("detail").cast("long"))
        )
        found = found.unionByName(clash)
    return found


def over_long_text(columns: list[str] = FACT_TEXT_COLUMNS, limit: int = FACT_TEXT_LIMIT):
    """Column: true when any of the text columns is longer than ``limit``."""
    return F.greatest(*[F.coalesce(F.length(c), F.lit(0)) for c in columns]) > limit


class FactConstraintError(ValueError):
    """Raised before a write whose rows break the fact table's constraints."""
