"""Join helpers that keep broadcasts behind a size check.

Lookup tables (brands, categories, agencies, airlines, the calendar) are tiny,
but a broadcast hint is only applied after their row count is checked against
a limit; above it the planner's own choice (sort-merge join, or a runtime
switch under adaptive execution) is left in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row limit under which a lookup table is broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000

_checked: dict[tuple, bool] = {}


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows (checked once per plan)."""
    key = (df.semanticHash(), max_rows)
    if key not in _checked:
        _checked[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _checked[key] else df


def bounded(df: DataFrame) -> DataFrame:
    """Broadcast a table whose size is bounded by construction (a date or month spine, a
    per-month or per-lookup summary); its row count does not grow with the facts."""
    return F.broadcast(df)


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of an aggregate of at most one row to every row of ``df``.

    The aggregate is broadcast and matched on a constant key, so this is a
    lookup of one row, not a pairing of two tables; ``df`` keeps its rows (with
    nulls when the aggregate is empty).
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one", "left"
    ).drop("_one")
