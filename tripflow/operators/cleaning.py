"""Row filters and gap filling of raw trips."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import parse_change_time
from tripflow.operators.quantiles import exact_quantiles
from tripflow.schemas import CANCELLED_LABEL, COMPLETED_LABEL, IMPUTED_COLUMNS


def column_medians(trips: DataFrame, columns: list[str] = IMPUTED_COLUMNS) -> dict[str, float | None]:
    """Exact median of the non-null values of each column (None if none).

    Id columns hold few distinct values, so one grouped pass of (value,
    count) pairs usually answers; otherwise distributed rank selection does,
    whose cost does not depend on how many distinct values a column has.
    """
    found = exact_quantiles(trips, columns, [0.5], few_values=True)
    return {c: found[c][0] for c in columns}


def impute_median(trips: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls of the given columns with their medians; values stay doubles."""
    fills = {
        c: F.coalesce(F.col(c), F.lit(m).cast("double")) if m is not None else F.col(c)
        for c, m in medians.items()
    }
    return trips.withColumns(fills)


def drop_missing_end(trips: DataFrame) -> DataFrame:
    """Keep trips with a non-null end_date; no other column is tested."""
    return trips.where(F.col("end_date").isNotNull())


def is_label(state: Column, label: str) -> Column:
    """Exact, case- and space-sensitive label test; null when the label is null."""
    return state == F.lit(label)


def not_cancelled(df: DataFrame, state_col: str = "state") -> DataFrame:
    """Drop rows whose label is exactly ``cancelado``; a null label is kept."""
    return df.where(~F.col(state_col).eqNullSafe(F.lit(CANCELLED_LABEL)))


def completed_only(df: DataFrame, state_col: str = "state") -> DataFrame:
    """Keep rows whose label is exactly ``completo``."""
    return df.where(is_label(F.col(state_col), COMPLETED_LABEL))


def with_changed_at(trips: DataFrame, out: str = "changed_at") -> DataFrame:
    """Add the parsed change time of ``last_update``."""
    return trips.withColumn(out, parse_change_time(F.col("last_update")))


def newer_than_mark(trips: DataFrame, mark_ts, inclusive: bool = False) -> DataFrame:
    """Raw rows changed strictly after the mark (a timestamp at midnight).

    Rows with unreadable change text never pass.  ``inclusive`` keeps rows
    changed exactly at the mark as well.
    """
    changed = parse_change_time(F.col("last_update"))
    mark = F.lit(mark_ts).cast("timestamp_ntz")
    return trips.where(changed >= mark if inclusive else changed > mark)
