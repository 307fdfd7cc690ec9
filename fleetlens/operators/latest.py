"""Collapse a change feed to its current state: the latest version per key.

The feeds re-send whole rows; rows equal in (key, version column) are exact
copies, so any one of them represents the version. Rows are dealt out by key
first and ranked there. Ranked before the shuffle, a task would sort all it has
read, and a file part holds many times its size in rows; dealt out, a task
sorts one partition. Large tables are dealt out to more partitions than the
session's usual number, so a partition does not grow with the table. Keys of a
booking feed hold a handful of versions each, so no key is hot here.

Column pruning passes through the window: a report that reads three columns
of the current bookings scans only those plus the key and version columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RN = "__version_rank"
#: Input of one partition, as Spark estimates it: for Parquet the size of its files, which rows exceed about ninefold.
PARTITION_BYTES = 16 << 20
#: Estimates from here on are no sizes: Spark takes a table of unknown size for one of 2**63 - 1 bytes, less for fewer columns.
UNKNOWN_BYTES = 1 << 50


def partitions_needed(df: DataFrame, spread: int = 1) -> int | None:
    """How many partitions a shuffle of ``df`` by key takes; None where the session's usual number will do.

    The usual number will do for small tables, where it leaves adaptive execution free to merge
    partitions, and for tables of unknown size, such as rows that a program made. Work that holds
    its rows several times over asks for ``spread`` times as many partitions.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    needed = size * spread // PARTITION_BYTES + 1
    return needed if size < UNKNOWN_BYTES and needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def _dealt_out(df: DataFrame, key: str | list[str]) -> DataFrame:
    keys = [key] if isinstance(key, str) else key
    needed = partitions_needed(df)
    return df.repartition(needed, *keys) if needed else df.repartition(*keys)


def latest_version(df: DataFrame, key: str | list[str], version_col: str) -> DataFrame:
    """Keep, per ``key``, one row with the greatest ``version_col``."""
    w = Window.partitionBy(key).orderBy(F.col(version_col).desc())
    return _dealt_out(df, key).withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def distinct_versions(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """One row per distinct (key, version): exact repeats collapse."""
    return df.dropDuplicates([key, version_col])


def current_bookings(reservations: DataFrame) -> DataFrame:
    """Per reservation_id, the feed row with the latest updated_at."""
    return latest_version(reservations, "reservation_id", "updated_at")


def current_flights(flights: DataFrame) -> DataFrame:
    """Per flight_id, the report with the latest reported_at."""
    return latest_version(flights, "flight_id", "reported_at")


def current_customers(customers: DataFrame) -> DataFrame:
    """Per customer_id, the customer row with the latest updated_at."""
    return latest_version(customers, "customer_id", "updated_at")


def latest_version_where(df: DataFrame, key: str, version_col: str, predicate) -> DataFrame:
    """Latest version per key, for the keys whose latest version satisfies a row-local ``predicate``.

    Only keys with at least one version matching ``predicate`` can qualify, so those
    keys are found first with a scan that the predicate prunes, and only their
    versions are shuffled for deduplication. The result equals
    ``latest_version(df, ...).filter(predicate)`` but moves a small slice of the feed
    instead of all of it.
    """
    keys = df.filter(predicate).select(key).distinct()
    candidates = df.join(keys, key, "left_semi")
    return latest_version(candidates, key, version_col).filter(predicate)


def first_version(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Keep, per ``key``, one row with the smallest ``version_col`` (the version first sent)."""
    w = Window.partitionBy(key).orderBy(F.col(version_col).asc())
    return _dealt_out(df, key).withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)
