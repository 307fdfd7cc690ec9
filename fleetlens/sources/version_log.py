"""Append-only storage for change feeds, and totals over the latest version of each key.

A :class:`VersionLog` keeps every batch of a feed in a folder of its own, written once. A batch that
is applied again after a stop is written again under its own number and replaces nothing but itself,
so no row is lost or counted twice. After every ``fold_after`` batches the log also stores one folder
with the latest version of each key up to there, so readers open a bounded number of folders.

:class:`LatestTotals` maintains an aggregate over those latest versions. A batch restates only the
groups that its keys are in or were in before, such as the old and the new day of a moved booking.
What a batch touches is read from the log, never from the result, so a stop between any two writes
leaves nothing that the next run does not mend.
"""

from __future__ import annotations

import functools
import operator
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from fleetlens.operators.joins import bounded
from fleetlens.operators.latest import latest_version
from fleetlens.session import checkpoint_root
from fleetlens.sources import store

FOLD_AFTER = 50


class VersionLog:
    """Batches of rows in numbered folders; ``key`` and ``version_col`` say which row of a key is the latest."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str | list[str], version_col: str,
                 fold_after: int = FOLD_AFTER):
        self.spark, self.path, self.schema = spark, path, schema
        self.key, self.version_col, self.fold_after = key, version_col, fold_after

    def _folders(self, kind: str, after: int, upto: int | None) -> list[tuple[int, str]]:
        """Number and newest complete version of the ``kind`` folders in ``(after, upto]``, in order."""
        found = []
        for name in store.folder_names(self.spark, self.path):
            prefix, _, number = name.partition("-")
            if prefix == kind and int(number) > after and (upto is None or int(number) <= upto):
                version = store.latest_path(self.spark, os.path.join(self.path, name))
                if version is not None:
                    found.append((int(number), version))
        return sorted(found)

    def _paths(self, upto: int | None = None) -> list[str]:
        folded = self._folders("upto", -1, upto)[-1:]
        return [path for _, path in folded + self._folders("batch", folded[0][0] if folded else -1, upto)]

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch. Batches before it are taken as finished and may be folded."""
        before = self._paths(batch_id - 1)
        if len(before) > self.fold_after:
            latest = latest_version(self._read(before), self.key, self.version_col)
            store.publish(latest, os.path.join(self.path, f"upto-{batch_id - 1:012d}"))
        store.publish(rows.select(*self.schema.fieldNames()), os.path.join(self.path, f"batch-{batch_id:012d}"))

    def batch(self, batch_id: int) -> DataFrame:
        return self._read([path for _, path in self._folders("batch", batch_id - 1, batch_id)])

    def versions(self, upto: int | None = None) -> DataFrame:
        """Stored versions of every key, its latest always among them."""
        return self._read(self._paths(upto))

    def latest(self, upto: int | None = None) -> DataFrame:
        return latest_version(self.versions(upto), self.key, self.version_col)

    def is_new(self, before: int) -> bool:
        """Whether no batch came before this one."""
        return not self._paths(before - 1)


def _in(groups: list[str]) -> Column:
    """Rows whose groups equal those of a table that names them ``_in_<group>``; nulls equal nulls."""
    return functools.reduce(operator.and_, [F.col(g).eqNullSafe(F.col(f"_in_{g}")) for g in groups])


class LatestTotals:
    """``totals`` of the latest version of each key, kept per group.

    ``totals`` takes rows with the feed's columns and returns one row per value of ``groups``. Groups must
    be few enough to broadcast, like days or days by brand; keys may be as many as the feed has.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, version_col: str, groups: list[str],
                 totals: Callable[[DataFrame], DataFrame]):
        checkpoint_root(spark)
        self.groups, self.totals, self.key = groups, totals, key
        self.feed = VersionLog(spark, os.path.join(root, "versions"), schema, key, version_col)
        self.columns = totals(spark.createDataFrame([], schema)).schema
        stored = StructType(list(self.columns.fields)).add("_filled", "boolean").add("_batch", LongType())
        for field in stored.fields:
            field.nullable = True
        self.stored = VersionLog(spark, os.path.join(root, "totals"), stored, groups, "_batch")

    def apply(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Add one batch of feed rows; returns the restated groups. One left without a key has null totals.

        Later batches only ask for the latest version of a key and for the groups that it was in, so the log
        takes one version per key and group.
        """
        first = self.feed.is_new(batch_id)
        self.feed.add(latest_version(rows, [self.key, *self.groups], self.feed.version_col), batch_id)
        restated = self._filled(self.feed.latest(batch_id)) if first else self._restate(batch_id)
        self.stored.add(restated.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)
        return self.stored.batch(batch_id)

    def _filled(self, latest: DataFrame) -> DataFrame:
        return self.totals(latest).withColumn("_filled", F.lit(True))

    def _restate(self, batch_id: int) -> DataFrame:
        versions = self.feed.versions(batch_id)
        keys = self.feed.batch(batch_id).select(self.key).distinct()
        # Late rows mostly concern recent keys: the range lets Parquet skip the files of old ones.
        low, high = keys.agg(F.min(self.key), F.max(self.key)).first()
        near = versions.filter(F.col(self.key).between(low, high))
        held = near.join(keys, self.key, "left_semi")
        touched = held.select(*[F.col(g).alias(f"_in_{g}") for g in self.groups]).distinct().checkpoint(eager=True)
        members = versions.join(bounded(touched), _in(self.groups), "left_semi").select(self.key).distinct()
        latest = latest_version(versions.join(members, self.key, "left_semi"), self.key, self.feed.version_col)
        totals = self._filled(latest.join(bounded(touched), _in(self.groups), "left_semi"))
        return touched.join(totals, _in(self.groups), "left").select(
            *[F.col(f"_in_{g}").alias(g) for g in self.groups], *[c for c in totals.columns if c not in self.groups])

    def table(self) -> DataFrame:
        """The totals after the last batch."""
        return self.stored.latest().filter("_filled").select(*self.columns.fieldNames())
