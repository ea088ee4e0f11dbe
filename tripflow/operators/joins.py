"""Join helpers that broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a dimension-like side is shipped to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def row_count_at_most(df: DataFrame, bound: int) -> tuple[int, bool]:
    """Count rows up to ``bound + 1``; return (count, within bound).

    Counted anew each time, as the table behind an equal plan may have changed.
    """
    n = df.limit(bound + 1).count()
    return n, n <= bound


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The count is an action on the (small) side only.  Beyond the bound the side
    is returned unmarked, so the planner falls back to a shuffled join and
    adaptive execution can still split skewed keys.
    """
    _, small = row_count_at_most(df, max_rows)
    return F.broadcast(df) if small else df
