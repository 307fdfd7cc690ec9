"""Version history of the change feeds: type-2 histories and status transitions.

Versions are the distinct (key, version time) rows of a feed. All windows here
are partitioned by the entity key, and an entity holds only a handful of
versions, so no window partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.latest import distinct_versions
from fleetlens.operators.scd2 import Type2History


def status_transition_counts(reservations: DataFrame) -> DataFrame:
    """Count (previous status, next status) pairs between consecutive versions of each booking."""
    versions = distinct_versions(reservations.select("reservation_id", "updated_at", "status"),
                                 "reservation_id", "updated_at")
    w = Window.partitionBy("reservation_id").orderBy("updated_at")
    pairs = versions.select(F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
                            F.lag("updated_at").over(w).alias("_prev"))
    return pairs.filter(F.col("_prev").isNotNull()).groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def feed_batches(feed: DataFrame, later_months: int = 3, time_col: str = "updated_at") -> list[Column]:
    """Filters that cut a feed by month of its send time: the earlier months together, then one for each
    of the last ``later_months``. Only the distinct months come to the driver."""
    month = F.trunc(F.to_date(time_col), "month")
    months = [r[0] for r in feed.select(month.alias("m")).distinct().orderBy("m").collect()]
    later = months[1:][-later_months:] if later_months else []
    if not later:
        return [F.lit(True)]
    return [month.isNull() | (month < F.lit(later[0])), *[month == F.lit(m) for m in later]]


def replay_history(feed: DataFrame, root: str, key: str, version_col: str, value_cols: list[str],
                   later_months: int = 3) -> DataFrame:
    """Build a type-2 history incrementally: an initial load, then one merge per later month of
    feed time. Closed versions are written once; see :class:`fleetlens.operators.scd2.Type2History`."""
    history = Type2History(feed.sparkSession, root, key, version_col, value_cols)
    for i, part in enumerate(feed_batches(feed, later_months, version_col)):
        history.merge(feed.filter(part), recorded=i)
    return history.table()
