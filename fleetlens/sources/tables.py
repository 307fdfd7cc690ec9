"""Readers for the raw feeds and lookup tables stored as one Parquet file per table.

All reads use the declared schemas in :mod:`fleetlens.sources.schemas`; nothing
is inferred. Readers are lazy: Catalyst prunes columns and pushes filters into
the Parquet scan of whatever query is built on top.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass
class Sources:
    """Lazy handles on every input table of one data folder."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def reservations(self) -> DataFrame:
        return self.table("reservations")

    @property
    def flights(self) -> DataFrame:
        return self.table("flights")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def brands(self) -> DataFrame:
        return self.table("brands")

    @property
    def vehicle_categories(self) -> DataFrame:
        return self.table("vehicle_categories")

    @property
    def agencies(self) -> DataFrame:
        return self.table("agencies")

    @property
    def airlines(self) -> DataFrame:
        return self.table("airlines")


def register_star(tables: dict[str, DataFrame]) -> None:
    """Make each table queryable by name from Spark SQL (temporary views of this session)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
