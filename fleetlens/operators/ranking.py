"""Ranks over a whole population without funnelling it through one task.

``Window.orderBy`` with no partition sends every row to a single task. For a
population that grows with the data (all booking customers, say) the rank of
a value is instead derived from a histogram of distinct values and a
distributed prefix sum:

1. reduce to one row per distinct value with its count (partial aggregation);
2. range-partition those rows by value, so partition ``p`` holds a contiguous
   value interval and every partition id orders the intervals;
3. total each partition (one row per partition) and prefix-sum those totals;
4. prefix-sum inside each partition and add the partition's offset.

The range-partitioned histogram is checkpointed so partition ids stay fixed
between steps 3 and 4 and lineage stays short.

For tables bounded by a lookup (brands, agencies, airlines per month) a plain
window is used instead; see the plans that rank those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.joins import broadcast_if_small
from fleetlens.session import checkpoint_root


def count_worse(df: DataFrame, value: str, worse: str, out: str = "worse", partitions: int | None = None) -> DataFrame:
    """Add ``out``: how many rows of ``df`` have a strictly worse ``value``.

    Also adds ``<out>_population``, the number of rows with a non-null value.
    ``worse`` is ``"larger"`` or ``"smaller"``. Rows with a null value get nulls.
    """
    if worse not in ("larger", "smaller"):
        raise ValueError("worse must be 'larger' or 'smaller'")
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hist = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    # Worse values first: ascending for "smaller", descending for "larger".
    order = F.col(value).asc() if worse == "smaller" else F.col(value).desc()
    ranged = (
        hist.repartitionByRange(n_parts, order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # One row per range partition: the windows below see at most ``n_parts`` rows.
    totals = ranged.groupBy("_part").agg(F.sum("_n").alias("_t"))
    offsets = totals.select(
        "_part",
        F.coalesce(
            F.sum("_t").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
        F.sum("_t").over(Window.partitionBy()).alias("_pop"),
    )
    local = ranged.select(
        value,
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    counts = local.join(F.broadcast(offsets), "_part").select(
        value,
        (F.col("_off") + F.col("_before")).cast("long").alias(out),
        F.col("_pop").cast("long").alias(f"{out}_population"),
    )
    # One row per distinct value: broadcast when that is small (few distinct values
    # of a hot column), else a shuffle join that adaptive execution splits on skew.
    return df.join(broadcast_if_small(counts), value, "left")


def rank_within(df: DataFrame, groups: list[str], value: str, out: str, descending: bool = True) -> DataFrame:
    """Add ``out``: 1 + the rows of the same ``groups`` with a strictly better ``value``, however large a group is.

    Without ``groups`` all rows are ranked together. Larger values are better if ``descending``.
    """
    checkpoint_root(df.sparkSession)
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranged = (
        df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
        .repartitionByRange(n_parts, *groups, order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # One row for each group and range partition it reaches into.
    totals = ranged.groupBy("_part", *groups).agg(F.sum("_n").alias("_t"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("_part", *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *groups, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    better = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    ranks = _join_null_safe(better, broadcast_if_small(offsets), ["_part", *groups])
    ranks = ranks.select(*groups, value, (F.lit(1) + F.col("_before") + F.col("_off")).cast("long").alias(out))
    return _join_null_safe(df, broadcast_if_small(ranks), [*groups, value])


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Look each row of ``left`` up in ``right``, where a null key equals another null."""
    named = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(named, same).drop(*[f"_r_{k}" for k in keys])


def number_rows(df: DataFrame, group: str, order: list[str], out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1, 2, 3 ... within each ``group`` by ``order``, however large a group is.

    Groups are few, such as brands. Rows are range-partitioned by group and order and numbered inside each partition; the group's
    rows in earlier partitions are added.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, group, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # At most one row per group and range partition.
    totals = ranged.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(group).alias("_group"), F.col("_part").alias("_at"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off")
    )
    local = ranged.withColumn("_row", F.row_number().over(Window.partitionBy("_part", group).orderBy(*order)))
    return (
        local.join(F.broadcast(offsets), (F.col("_part") == F.col("_at")) & F.col(group).eqNullSafe(F.col("_group")))
        .withColumn(out, F.col("_row") + F.col("_off"))
        .drop("_part", "_row", "_group", "_at", "_off")
    )


def quintile_score(worse_count: str, population: str) -> F.Column:
    """1 + floor(5 x (r - 1) / n) with r = 1 + worse_count: 1 is the bottom fifth, 5 the top."""
    return (F.lit(1) + F.floor(F.col(worse_count) * 5 / F.col(population))).cast("int")
