"""Groups of near-equal embeddings, by random-hyperplane hashing and exact cosines.

Vectors on the same side of a set of random hyperplanes share a bucket; several tables with planes
of their own make it unlikely that two close vectors never meet. All pairs of a bucket are
compared inside a task, in blocks of bounded size, and leave it as counts and as links to the
smallest id around, never as pairs. Connected components join the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.storage import stored

TABLES = 24
BITS = 12
BLOCK_ROWS = 1024


def plane_codes(vectors: np.ndarray, tables: int, bits: int, seed: int) -> np.ndarray:
    """Bucket number of each vector in each table."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], tables * bits))
    sides = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return (sides @ (1 << np.arange(bits))).astype(np.int32)


def compare_block(ids, copies, codes, vectors, second, table, threshold):
    """Links of a block as (id, linked copies, smallest id of its group in the block).

    ``second`` marks the rows of the other block, if two are compared; pairs inside either are left
    to the call that compares it with itself. Pairs that met in an earlier table are left out.
    """
    if second.any():
        left, right = np.flatnonzero(~second), np.flatnonzero(second)
        i, j = np.nonzero(vectors[left] @ vectors[right].T >= threshold)
        i, j = left[i], right[j]
    else:
        i, j = np.nonzero(np.triu(vectors @ vectors.T >= threshold, 1))
    if table:
        fresh = np.ones(len(i), dtype=bool)
        for earlier in range(table):
            fresh &= codes[i, earlier] != codes[j, earlier]
        i, j = i[fresh], j[fresh]
    if not len(i):
        return None
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    roots = ids.copy()
    while True:
        before = roots.copy()
        np.minimum.at(roots, i, before[j])
        np.minimum.at(roots, j, before[i])
        if (roots == before).all():
            break
    linked = np.flatnonzero(links)
    return ids[linked], links[linked].astype(np.int64), roots[linked]


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys from batches sorted by them."""
    kept: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.array([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        cuts = [0, *(np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            key = tuple(columns[:, start])
            if kept and key != last:
                yield pa.Table.from_batches(kept)
                kept = []
            kept.append(batch.slice(start, end - start))
            last = key
    if kept:
        yield pa.Table.from_batches(kept)


def near_embeddings(
    rows: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label", tables: int = TABLES, bits: int = BITS, seed: int = 11
) -> DataFrame:
    """One row (key, n_links, component_id, kept) for each row.

    Two vectors are compared only if their labels are equal and not null. ``n_links`` counts the
    other vectors found with a cosine of at least ``threshold``, equal ones included; the component
    is the smallest key that such links reach, and ``kept`` marks it. Vectors that are null, empty,
    zero or hold null or non-finite components, and those of another length, link with nothing.
    At a cosine of 0.93 a pair meets in one of the 24 tables with a probability of 99.7 %, and
    closer ones more surely. Keys should be distinct; other columns are ignored.
    """
    given = rows.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists("vector", lambda x: x != 0)
    valid = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    # Equal vectors are compared once and count as often as they occur.
    alike = F.xxhash64("label", "vector"), F.hash("vector", "label"), F.size("vector")
    valid = valid.withColumn("same", F.struct(*(c.alias(f"k{i}") for i, c in enumerate(alike))))
    distinct = stored(valid.groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")), "vectors")

    def into_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                vectors = part.column("vector")
                sizes = vectors.value_lengths().to_numpy()
                for size in np.unique(sizes):
                    at = np.flatnonzero(sizes == size)
                    block = vectors.take(pa.array(at)).flatten().to_numpy().reshape(len(at), size)
                    block = block / np.abs(block).max(axis=1, keepdims=True)
                    unit = block / np.linalg.norm(block, axis=1, keepdims=True)
                    codes = plane_codes(unit, tables, bits, seed)
                    packed, signs = [u.tobytes() for u in unit], [c.tobytes() for c in codes]
                    chosen = part.select(["id", "copies", "area"]).take(pa.array(at))
                    for table in range(tables):
                        bucket = (codes[:, table].astype(np.int64) * tables + table) * 65536 + size
                        columns = [*chosen.columns, pa.array(bucket), pa.array(signs, pa.binary()), pa.array(packed, pa.binary())]
                        yield pa.RecordBatch.from_arrays(columns, names=["id", "copies", "area", "bucket", "codes", "unit"])

    areas = distinct.select("id", "copies", F.xxhash64("label").alias("area"), "vector")
    bucketed = areas.mapInArrow(into_buckets, "id long, copies long, area long, bucket long, codes binary, unit binary")
    bucketed = stored(bucketed, "buckets")
    # A bucket larger than a block is split, and each pair of its blocks is a unit of work.
    sizes = bucketed.groupBy("area", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    spread = (
        bucketed.join(sizes, ["area", "bucket"])
        .withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("area", "bucket", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), (F.col("own") > F.col("other")).alias("second"), "id", "copies", "codes", "unit")
    )
    unit_of_work = ["area", "bucket", "one", "two"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for group in groups_of(batches, unit_of_work):
            if group.num_rows < 2 or group["one"][0] != group["two"][0] and not 0 < pc.sum(group["second"]).as_py() < group.num_rows:
                continue
            units = np.frombuffer(b"".join(group["unit"].to_pylist())).reshape(group.num_rows, -1)
            codes = np.frombuffer(b"".join(group["codes"].to_pylist()), dtype=np.int32).reshape(group.num_rows, tables)
            table = group["bucket"][0].as_py() // 65536 % tables
            out = compare_block(group["id"].to_numpy(), group["copies"].to_numpy(), codes, units, group["second"].to_numpy(), table, threshold)
            if out:
                found.append(out)
                held += len(out[0])
            if held > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["id", "links", "root"])
                found, held = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["id", "links", "root"])

    found = stored(spread.repartition(*unit_of_work).sortWithinPartitions(*unit_of_work).mapInArrow(compare, "id long, links long, root long"), "near")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "root")).withColumnRenamed("node", "id")
    judged = distinct.select("same", "id", "copies").join(links, "id", "left").join(components, "id", "left")
    by_copy = judged.select("same", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    members = valid.select("id", "same").join(by_copy, "same").select("id", "links", "component")
    component = F.coalesce("component", "id")
    return (
        given.select("id")
        .join(members, "id", "left")
        .select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
    )
