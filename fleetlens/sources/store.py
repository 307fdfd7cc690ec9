"""Versioned table folders: write a new version, read the newest complete one.

A table is a folder of versions ``<table>/v<UTC time>-<id>``. A job writes a
new version and never touches older ones; Spark's committer writes
``_SUCCESS`` last, so a version is complete exactly when that marker exists.
Readers take the newest complete version. A job stopped half-way leaves an
incomplete version that no reader sees, and its rerun simply writes another,
so reruns neither lose nor duplicate rows. Pruning old versions is left to the
operator's retention policy.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    fs, root = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()] if fs.exists(root) else []


def new_version_path(table_dir: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return os.path.join(table_dir, f"v{stamp}-{uuid.uuid4().hex[:12]}")


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None, fmt: str = "parquet",
            options: dict | None = None) -> str:
    """Write ``df`` as a new version of the table in ``table_dir``; returns the version folder."""
    path = new_version_path(table_dir)
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Complete version folders of a table, oldest first."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v"):
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(os.path.join(table_dir, name))
    return sorted(out)


def latest_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = complete_versions(spark, table_dir)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, table_dir: str, schema=None, fmt: str = "parquet",
                options: dict | None = None) -> DataFrame | None:
    path = latest_path(spark, table_dir)
    if path is None:
        return None
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def put_in_place(spark: SparkSession, finished: str, target: str) -> str | None:
    """Make the folder ``finished`` the content of ``target`` by renaming.

    What ``target`` held before is kept, as a hidden folder beside it whose path is returned: nothing
    is deleted. Both renames are single steps on a file system with folders, so a reader sees the
    earlier content, none for a moment, or the new one, never a mixture.
    """
    fs, new = _fs(spark, finished)
    place = spark._jvm.org.apache.hadoop.fs.Path(target)
    kept = None
    if fs.exists(place):
        kept = os.path.join(os.path.dirname(target), f"_replaced-{os.path.basename(target)}-{os.path.basename(new_version_path(''))}")
        if not fs.rename(place, spark._jvm.org.apache.hadoop.fs.Path(kept)):
            raise OSError(f"cannot set {target} aside")
    fs.mkdirs(place.getParent())
    if not fs.rename(new, place):
        raise OSError(f"cannot move new content to {target}")
    return kept


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (used to record a finished step of a resumable job)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A stable id of the input files' state (names, sizes, modification times)."""
    import hashlib

    h = hashlib.sha256()
    for path in sorted(paths):
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            h.update(f"{path}:missing".encode())
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


def overwrite_partitions(df: DataFrame, path: str, part: str) -> None:
    """Replace only the partitions of the table at ``path`` that occur in ``df``."""
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(part).parquet(path)
    finally:
        spark.conf.set(key, before)


def has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    """Whether a partitioned table folder holds at least one ``column=`` partition."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    return any(st.getPath().getName().startswith(f"{column}=") for st in fs.listStatus(p))
