"""Batch ingestion of the three change feeds into current tables, with quarantine.

Each feed is read with its declared schema, validated (required columns,
status domain, rental length), and collapsed to its latest valid version per
key. Results are published as new versions of versioned table folders
(:mod:`fleetlens.sources.store`), so a stopped run leaves nothing visible and a
rerun produces the same table. Current bookings are partitioned by pickup
date and current flights by arrival date, so date-filtered reports prune
partitions.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.latest import latest_version
from fleetlens.operators.validate import split_valid, violation_reasons
from fleetlens.sources import store
from fleetlens.sources.schemas import BOOKING_STATUSES, FLIGHT_STATUSES, LOOKUPS, SCHEMAS
from fleetlens.sources.tables import Sources

BOOKING_REQUIRED = [
    "reservation_id", "brand_id", "customer_id", "category_id", "pickup_datetime", "return_datetime",
    "rental_days", "daily_rate_applied", "status", "created_at", "updated_at",
]
FLIGHT_REQUIRED = [
    "flight_id", "airline_id", "flight_number", "origin", "arrival_datetime", "is_international",
    "passengers_estimated", "status", "reported_at",
]
RENTAL_DAYS_RANGE = (1, 7)


def validate_reservations(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_valid(
        feed,
        violation_reasons(BOOKING_REQUIRED, {"status": BOOKING_STATUSES}, {"rental_days": RENTAL_DAYS_RANGE}),
    )


def validate_flights(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_valid(feed, violation_reasons(FLIGHT_REQUIRED, {"status": FLIGHT_STATUSES}))


def current_valid_bookings(feed: DataFrame) -> DataFrame:
    valid, _ = validate_reservations(feed)
    return latest_version(valid, "reservation_id", "updated_at")


def current_valid_flights(feed: DataFrame) -> DataFrame:
    valid, _ = validate_flights(feed)
    return latest_version(valid, "flight_id", "reported_at")


@dataclass
class IngestResult:
    current_path: str
    quarantine_path: str | None


def _publish_feed(current: DataFrame, invalid: DataFrame | None, out_dir: str, name: str,
                  date_col: str | None, part_col: str | None = None) -> IngestResult:
    part = None
    if date_col:
        # Rebalance on the partition column: few files per date, with adaptive
        # execution splitting a heavy date across tasks and merging light ones.
        current = current.withColumn(part_col, F.to_date(date_col)).hint("rebalance", part_col)
        part = [part_col]
    cur_path = store.publish(current, os.path.join(out_dir, name), part)
    q_path = store.publish(invalid, os.path.join(out_dir, f"{name}_quarantine")) if invalid is not None else None
    return IngestResult(cur_path, q_path)


def ingest_reservations(sources: Sources, out_dir: str) -> IngestResult:
    valid, invalid = validate_reservations(sources.reservations)
    current = latest_version(valid, "reservation_id", "updated_at")
    return _publish_feed(current, invalid, out_dir, "reservations", "pickup_datetime", "pickup_date")


def ingest_flights(sources: Sources, out_dir: str) -> IngestResult:
    valid, invalid = validate_flights(sources.flights)
    current = latest_version(valid, "flight_id", "reported_at")
    return _publish_feed(current, invalid, out_dir, "flights", "arrival_datetime", "arrival_date")


def ingest_customers(sources: Sources, out_dir: str) -> IngestResult:
    current = latest_version(sources.customers, "customer_id", "updated_at")
    return _publish_feed(current, None, out_dir, "customers", None)


def read_current(spark: SparkSession, out_dir: str, name: str, where: Column | None = None) -> DataFrame:
    """The newest published current table, in its feed's column order.

    ``where`` may also use the column that the table's folders are cut by (``pickup_date``,
    ``arrival_date``), so that only the folders it asks for are read.
    """
    df = store.read_latest(spark, os.path.join(out_dir, name))
    if df is None:
        raise FileNotFoundError(f"no published version of {name} under {out_dir}")
    return (df if where is None else df.filter(where)).select(*SCHEMAS[name].fieldNames())


def with_quarantined(valid: DataFrame, quarantined: DataFrame, key: str, latest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The latest version of every key of a feed, from its ingested table and its quarantine.

    Only a key with a quarantined version can have another latest version than its valid one. The
    versions of those keys go through ``latest``; all other rows are taken as they were ingested.
    """
    doubtful = quarantined.select(key).distinct()
    versions = valid.join(doubtful, key, "left_semi").unionByName(quarantined)
    return valid.join(doubtful, key, "left_anti").unionByName(latest(versions))


class LookupCheckError(ValueError):
    """A lookup table has a null or repeated key."""


def check_lookups(sources: Sources) -> dict[str, DataFrame]:
    """Read the four lookup tables and fail if any key is null or repeated."""
    tables = {name: sources.table(name) for name in LOOKUPS}
    problems = []
    for name, df in tables.items():
        key = df.columns[0]
        stats = df.agg(
            F.count_if(F.col(key).isNull()).alias("nulls"),
            (F.count(key) - F.count_distinct(key)).alias("repeats"),
        ).first()
        if stats["nulls"] or stats["repeats"]:
            problems.append(f"{name}: {stats['nulls']} null and {stats['repeats']} repeated {key}")
    if problems:
        raise LookupCheckError("; ".join(problems))
    return tables


def publish_lookups(sources: Sources, out_dir: str) -> dict[str, str]:
    """Check, then write each lookup table unchanged; returns the folder of each."""
    return {name: store.publish(df, os.path.join(out_dir, name)) for name, df in check_lookups(sources).items()}


def load_lookup_tables(sources: Sources, out_dir: str) -> DataFrame:
    """Check, then write each lookup table unchanged; returns (table_name, rows)."""
    counts = [(name, sources.spark.read.parquet(path).count()) for name, path in publish_lookups(sources, out_dir).items()]
    return sources.spark.createDataFrame(counts, "table_name string, rows bigint")
