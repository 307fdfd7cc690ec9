"""An incrementally maintained type-2 history that never rewrites closed versions.

Layout under the store folder (both partitioned by a hash bucket of the key):

* ``closed/``: versions with a known end, appended once per merge with the
  merge's ``recorded`` number. When a late, older version splits a closed
  interval, the corrected interval is appended again with a newer
  ``recorded``; readers keep the newest record per (key, valid_from), so
  nothing already written is modified.
* ``open/``: the current version of every key; a merge rewrites only the
  buckets of the keys it touches.

A merge reads its batch once, rebuilds the touched keys' chains from their open
versions on, appends what changed and replaces the touched open buckets. Closed
versions are read only for keys with a version older than their open one, and
then only the intervals that end after it. Replaying a merge changes nothing:
unchanged intervals are filtered out, and of an interval that a stopped merge
had already appended, readers keep one record. So a rerun after a stop is safe.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.latest import partitions_needed
from fleetlens.session import checkpoint_root
from fleetlens.sources import store
from fleetlens.sources.store import overwrite_partitions

BUCKETS = 64
# Keys of a merge up to this number go to every task, about as much as Spark broadcasts by itself.
BROADCAST_KEYS = 100_000


class Type2History:
    def __init__(self, spark: SparkSession, root: str, key: str, version_col: str, value_cols: list[str],
                 buckets: int = BUCKETS):
        checkpoint_root(spark)
        self.spark, self.key, self.version_col, self.values, self.buckets = spark, key, version_col, value_cols, buckets
        self.closed_path = os.path.join(root, "closed")
        self.open_path = os.path.join(root, "open")

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _closed_latest(self, keys: DataFrame) -> DataFrame:
        """The newest record of each closed interval of ``keys``."""
        closed = self.spark.read.parquet(self.closed_path).join(keys, self.key, "left_semi")
        w = Window.partitionBy(self.key, "valid_from").orderBy(F.col("recorded").desc())
        return closed.repartition(self.key).withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")

    def _chain(self, versions: DataFrame) -> DataFrame:
        """Each distinct version with the time of the next one of its key; both windows use one shuffle and one sort."""
        k = self.key
        same = Window.partitionBy(k, "valid_from").orderBy("valid_from")
        rows = versions.repartition(k).withColumn("_r", F.row_number().over(same)).filter(F.col("_r") == 1).drop("_r")
        rows = rows.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(k).orderBy("valid_from")))
        return rows.withColumn("_bucket", self._bucket()).checkpoint(eager=True)

    def merge(self, rows: DataFrame, recorded: int) -> None:
        k, cols = self.key, self.values
        chain = rows.select(k, F.col(self.version_col).alias("valid_from"), *cols)
        kept = tail_closed = None
        if store.has_partitions(self.spark, self.open_path, "_bucket"):
            chain = chain.checkpoint(eager=True)
            buckets = [r[0] for r in chain.select(self._bucket()).distinct().collect()]
            open_rows = self.spark.read.parquet(self.open_path).filter(F.col("_bucket").isin(buckets))
            first_new = chain.groupBy(k).agg(F.min("valid_from").alias("_first_new"))
            touched = open_rows.join(broadcast_if_small(first_new, BROADCAST_KEYS), k).checkpoint(eager=True)
            kept = open_rows.join(broadcast_if_small(touched.select(k), BROADCAST_KEYS), k, "left_anti")
            chain = chain.unionByName(touched.select(k, "valid_from", *cols))
            # No closed interval of a key ends after its open version begins.
            late = touched.filter(F.col("_first_new") < F.col("valid_from")).select(k, "_first_new")
            if not late.isEmpty() and store.has_partitions(self.spark, self.closed_path, "_bucket"):
                tail_closed = self._closed_latest(late).join(late, k).filter(F.col("valid_to") > F.col("_first_new"))
                chain = chain.unionByName(tail_closed.select(k, "valid_from", *cols))
        chain = self._chain(chain)

        closed_now = chain.filter(F.col("valid_to").isNotNull())
        if tail_closed is not None:
            closed_now = closed_now.join(
                tail_closed.select(k, "valid_from", "valid_to"), [k, "valid_from", "valid_to"], "left_anti"
            )
        # Few files per bucket, whatever the number of tasks.
        (closed_now.withColumn("recorded", F.lit(int(recorded)).cast("long")).hint("rebalance", "_bucket")
         .write.mode("append").partitionBy("_bucket").parquet(self.closed_path))

        open_now = chain.filter(F.col("valid_to").isNull()).drop("valid_to")
        if kept is not None:
            open_now = kept.unionByName(open_now.select(*kept.columns))
        # The buckets that are read here are replaced only after every task has finished.
        overwrite_partitions(open_now.hint("rebalance", "_bucket"), self.open_path, "_bucket")

    def table(self) -> DataFrame:
        """Every version with its number, validity interval and current flag."""
        k, cols = self.key, self.values
        current = self.spark.read.parquet(self.open_path)
        no_end = F.lit(None).cast(current.schema["valid_from"].dataType)
        rows = current.select(k, "valid_from", no_end.alias("valid_to"), F.lit(None).cast("long").alias("recorded"), *cols)
        if store.has_partitions(self.spark, self.closed_path, "_bucket"):
            rows = rows.unionByName(self.spark.read.parquet(self.closed_path).select(*rows.columns))
        # Both windows use one shuffle and one sort; a long history goes to more partitions.
        needed = partitions_needed(rows)
        rows = rows.withColumn("is_current", F.col("valid_to").isNull()).repartition(*([needed] if needed else []), k)
        newest = Window.partitionBy(k, "valid_from", "is_current").orderBy(F.col("recorded").desc())
        rows = rows.withColumn("_r", F.row_number().over(newest)).filter(F.col("is_current") | (F.col("_r") == 1))
        w = Window.partitionBy(k).orderBy("valid_from")
        return rows.select(k, F.row_number().over(w).cast("int").alias("version"), "valid_from", "valid_to", "is_current", *cols)
