"""Running totals over time that no single task has to add up.

A running total over years of events would put a whole group into one task. Here each day is
summed on its own, the totals of the days before it are carried in, and only those, one row per
group and day, are summed in a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.joins import broadcast_if_small


def running_totals(events: DataFrame, groups: list[str], time: str, values: list[str]) -> DataFrame:
    """One row per group and time of ``events``: (groups, time, day, values), each value summed over all events up to that time.

    Events at the same time all count. Groups and times are not null.
    """
    moments = events.groupBy(*groups, time).agg(*[F.sum(v).alias(v) for v in values]).withColumn("day", F.to_date(time))
    days = moments.groupBy(*groups, "day").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(*groups).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*groups, "day", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    so_far = Window.partitionBy(*groups, "day").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    inside = moments.withColumns({v: F.sum(v).over(so_far) for v in values})
    joined = inside.join(broadcast_if_small(carried), [*groups, "day"])
    return joined.select(*groups, time, "day", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
