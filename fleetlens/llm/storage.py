"""Intermediate tables in the shared folder of the cluster, and range shards that never change.

Both live on the folder named by ``spark.checkpoint.dir``, so a lost executor costs at most the
tasks it was running: what earlier stages wrote is read again, not computed again.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import scratch_path

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
#: Rows that reach a Python worker at once while a table is stored: few, as texts can be very long.
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 500
SPLITTER_ROWS = 200_000
MOST_RANGES = 10_000
#: Rows of up to 16 bytes that may be sent to every executor; beyond that, joins shuffle.
MOST_SENT = 1_000_000
#: Functions whose last result stays in a Python worker.
KEPT_BY_WORKER: list[Callable] = []


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back, which cuts its lineage."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, label)
    usual = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, usual)
    return spark.read.schema(df.schema).parquet(path)


def kept_by_worker(make: Callable) -> Callable:
    """Keep what ``make`` returned last from task to task of a Python worker, until one comes that does other work."""
    kept = functools.lru_cache(maxsize=1)(make)
    KEPT_BY_WORKER.append(kept)
    return kept


def free_kept(but: Callable | None = None) -> None:
    """Drop what the worker keeps for tasks of other kinds."""
    for kept in KEPT_BY_WORKER:
        if kept is not but:
            kept.cache_clear()


def frees_memory(function: BatchFunction, keeps: Callable | None = None) -> BatchFunction:
    """Give memory back that earlier tasks and Arrow keep for later, as Python workers outlive their tasks.

    ``keeps`` is the function marked ``kept_by_worker`` that this task uses, if any.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept(keeps)
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return run


def sent_if_small(keys: DataFrame, most: int = MOST_SENT) -> DataFrame:
    """A stored table of a few short columns, marked for broadcast if it has at most ``most`` rows."""
    return F.broadcast(keys) if keys.count() <= most else keys


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or as a plain path, usable inside tasks."""
    return fs.FileSystem.from_uri(uri)


def by_ranges(table: DataFrame, payload: Column, range_bytes: int) -> DataFrame:
    """``table`` with one partition for each range of its integer column ``key``, numbered in ``shard``.

    There is a range for each ``range_bytes`` of payload, ``MOST_RANGES`` at most. Which keys serve
    as boundaries depends on their hash alone, so the same rows always give the same ranges, however
    they are spread over files and tasks. About ``SPLITTER_ROWS`` keys reach the driver, whatever
    the table's size. Null keys are in the first range.
    """
    whole = table.agg(F.count("*").alias("rows"), F.sum(F.octet_length(payload)).alias("bytes")).first()
    ranges = min(MOST_RANGES, (whole.bytes or 0) // range_bytes + 1)
    every = max(1, whole.rows // SPLITTER_ROWS)
    looked_at = table.where(F.col("key").isNotNull() & (F.pmod(F.xxhash64("key"), F.lit(every)) == 0))
    found = sorted(row.key for row in looked_at.select("key").collect())
    splitters = sorted({found[len(found) * i // ranges] for i in range(1, ranges)}) if found else []

    @F.pandas_udf("int")
    def place(keys):
        import numpy as np
        import pandas as pd

        known = keys.fillna(np.iinfo(np.int64).min).astype(np.int64)
        return pd.Series(np.searchsorted(np.array(splitters, dtype=np.int64), known, side="right"))

    return table.withColumn("shard", place("key")).repartitionById(len(splitters) + 1, "shard")
