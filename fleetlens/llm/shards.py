"""Contiguous shards of nearly equal byte size, from a global prefix sum of row sizes.

Rows are laid out in key order. Each range partition reports its total; the running sum of those
totals gives every partition its global start, and a window inside the partition gives every row
its own. A row belongs to the shard in whose equal slice of all bytes its middle byte lies, so
shards are contiguous in key order and miss the target by at most one row at either end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored


def balanced_shards(table: DataFrame, key: Column, size: Column, shards: int, **more: Column) -> DataFrame:
    """Rows of ``table`` as (key, size, the columns in ``more``, shard, slot).

    ``shard`` runs from 0 to ``shards - 1`` and ``slot`` from 0 without gaps inside each shard.
    Null keys come first and a null size counts as 0. Rows with equal keys are ordered by size
    and the further columns; rows equal in all of them are interchangeable. An empty table gives
    an empty result, and a row larger than a whole shard leaves neighbouring shards empty.
    Columns of ``table`` that are not named are ignored.
    """
    order = ["key", "size", *more]
    rows = table.select(key.alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), *(c.alias(n) for n, c in more.items()))
    rows = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shard-rows")

    # One row for each partition, whatever the table's size.
    totals = rows.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    starts = totals.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("byte_start"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("row_start"),
        F.sum("part_bytes").over(whole).alias("total"),
    )

    inside = Window.partitionBy("part").orderBy(*order)
    placed = (
        rows.withColumn("upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("nth", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), "part")
        .withColumn("row", F.col("row_start") + F.col("nth"))
        .withColumn("shard", F.expr(f"int(coalesce(least({shards - 1}, ((byte_start + upto) * 2 - size) * {shards} div nullif(total * 2, 0)), 0))"))
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(firsts), "shard").select(*order, "shard", (F.col("row") - F.col("first_row")).alias("slot"))
