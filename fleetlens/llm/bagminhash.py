"""Groups of near-equal documents by BagMinHash signatures over weighted word shingles.

A shingle that a text holds w times has weight w. The weight axis is cut into levels that double
in width, and each shingle drives a Poisson process on every level it reaches: points have a time,
a register and a weight, and count if their weight is below that of the shingle. A register keeps
its earliest time, so two texts agree in it with a probability equal to their weighted Jaccard
similarity. Points come in order of time, and a text is done once no later one can matter.

Registers are banded into buckets. Members of a bucket are first compared with one pivot, then with
a few, and what verified links have joined needs no further comparison. In the end the members of
different groups meet in blocks of bounded size, and only links leave a task, never pairs. Before
texts are read, sketches of four bits for each register rule out pairs that are far from similar, and
so do the shingles that a text has to itself: no partner can share them. Texts with few of those lie
in the middle of their group and serve as pivots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.embeddings import groups_of
from fleetlens.llm.shingles import TextHasher, counted, mix, text_chunks
from fleetlens.llm.storage import frees_memory, sent_if_small, stored

BANDS = 20
BAND_REGISTERS = 5
#: Natural logarithm of how seldom a register is still empty after the first sweep over a text.
FIRST_SWEEP = 6.0
#: Pivots of a bucket in the first rounds; in the last one all members left meet.
PIVOTS = (1, 16)
SKETCH_BITS = 4
#: Texts and words that meet as many others inside a task.
BLOCK_ROWS = 1024
BLOCK_WORDS = 2_000_000
#: What identifies a unit of work: a bucket or pivot and two of its blocks.
UNIT = ["bucket", "one", "two"]


def weight_levels(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Levels [0, 1), [1, 2), [2, 4), [4, 8) ... that each count reaches, as (row, low end, width)."""
    rows, lows, widths = [np.arange(len(counts))], [np.zeros(len(counts))], [np.ones(len(counts))]
    low = 1
    while len(reached := np.flatnonzero(counts > low)):
        rows.append(reached)
        lows.append(np.full(len(reached), float(low)))
        widths.append(np.full(len(reached), float(low)))
        low *= 2
    return np.concatenate(rows), np.concatenate(lows), np.concatenate(widths)


def signatures(texts: np.ndarray, shingles: np.ndarray, counts: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """Earliest time in each register of each text; infinite for texts without shingles."""
    earliest = np.full((n_texts, registers), np.inf)
    weight = np.bincount(texts, counts, n_texts)
    until = registers / np.maximum(weight, 1) * (np.log(registers) + FIRST_SWEEP)
    rows, lows, widths = weight_levels(counts)
    owner, seeds = texts[rows], mix(shingles[rows] + lows.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    reach = counts[rows] - lows
    while len(owner):
        at, time, step = np.arange(len(owner)), np.zeros(len(owner)), 0
        while len(at):
            step += 1
            drawn = mix(seeds[at] + np.uint64(step * 0xA24BAED4963EE407 % (1 << 64)))
            time = time - np.log1p((drawn >> np.uint64(11)) * -(2.0**-53)) / widths[at]
            early = time <= until[owner[at]]
            at, time, drawn = at[early], time[early], mix(drawn[early])
            counts_here = (drawn & np.uint64(0xFFFFFFFF)) * 2.0**-32 * widths[at] < reach[at]
            register = ((drawn >> np.uint64(32)) * np.uint64(registers)) >> np.uint64(32)
            np.minimum.at(earliest, (owner[at][counts_here], register[counts_here].astype(np.int64)), time[counts_here])
        # Texts with an empty register are swept again, further.
        open_texts = (weight > 0) & np.isinf(earliest).any(axis=1)
        until[open_texts] *= 2
        again = open_texts[owner]
        owner, seeds, widths, reach = owner[again], seeds[again], widths[again], reach[again]
    return earliest


def sketches(times: np.ndarray) -> np.ndarray:
    """The last bits of each register's hash, packed into 64-bit numbers."""
    each = 64 // SKETCH_BITS
    bits = mix(times.view(np.uint64)) & np.uint64((1 << SKETCH_BITS) - 1)
    bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % each))).reshape(len(bits), -1, each)
    return (bits << (np.arange(each, dtype=np.uint64) * np.uint64(SKETCH_BITS))).sum(axis=2, dtype=np.uint64)


def alike(a: str, b: str, registers: int, threshold: float) -> Column:
    """Whether two sketches differ in no more registers than similar texts do, five standard deviations allowed."""
    chance = (1 - threshold) * (1 - 2.0**-SKETCH_BITS)
    most = registers * chance + 5 * (registers * chance * (1 - chance)) ** 0.5
    words = -(-registers * SKETCH_BITS // 64)
    differing = []
    for i in range(words):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        differing.append(F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111))))
    return sum(differing[1:], differing[0]) <= most


def sign_documents(documents: DataFrame, bands: int, band_registers: int) -> DataFrame:
    """Rows (key, weight, same1, same2, sketch, bands): texts with equal shingles and counts have equal ``same``."""

    @frees_memory
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, factors = TextHasher(), mix(np.arange(1, band_registers + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for start, end, data, offsets in text_chunks(batch.column("text")):
                texts, shingles, counts = counted(*hasher.shingles(data, offsets))
                times = signatures(texts, shingles, counts, end - start, bands * band_registers)
                buckets = mix((times.view(np.uint64).reshape(end - start, bands, band_registers) * factors).sum(axis=2, dtype=np.uint64))
                weight = np.bincount(texts, counts, end - start).astype(np.int64)
                same = []
                for seed in (1, 2):
                    sums = np.zeros(end - start, np.uint64)
                    np.add.at(sums, texts, mix(mix(shingles + np.uint64(seed)) * counts.astype(np.uint64)))
                    same.append(sums)
                packed = pa.FixedSizeListArray.from_arrays(pa.array(buckets.view(np.int64).ravel()), bands).cast(pa.list_(pa.int64()))
                sketch = pa.array(list(sketches(times).view(np.int64)), pa.list_(pa.int64()))
                columns = [batch.column("key").slice(start, end - start), pa.array(weight), *(pa.array(s.view(np.int64)) for s in same), sketch, packed]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "weight", "same1", "same2", "sketch", "bands"])

    return documents.mapInArrow(sign, "key long, weight long, same1 long, same2 long, sketch array<long>, bands array<long>")


def own_weights(texts: DataFrame) -> DataFrame:
    """Rows (doc, own) for rows (key, text): the weight of the shingles that no other text has, where there are any."""

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TextHasher()
        for batch in batches:
            for start, _, data, offsets in text_chunks(batch.column("text")):
                rows, shingles, counts = counted(*hasher.shingles(data, offsets))
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), batch.column("key").take(pa.array(rows + start)), pa.array(counts)], names=["shingle", "doc", "n"])

    held = texts.mapInArrow(count, "shingle long, doc long, n long").groupBy("shingle").agg(F.count("*").alias("texts"), F.min("doc").alias("doc"), F.min("n").alias("n"))
    return held.where("texts = 1").groupBy("doc").agg(F.sum("n").alias("own"))


def links_in_units(units: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that connect the rows of each unit of work as all pairs of similar texts would.

    In a unit, rows marked ``second`` meet the others; if ``one`` equals ``two``, all rows meet each
    other. Texts have a weighted Jaccard similarity of at least ``threshold`` if they are linked. Rows
    that belong together already are not compared, so a unit gives fewer links than it has rows.
    """
    needed = stored(units.select(F.col("doc").alias("key")).distinct(), "texts-to-compare")
    texts = texts.join(sent_if_small(needed), "key", "left_semi").toDF("doc", "text")
    with_texts = units.join(texts, "doc").select(*UNIT, "second", "doc", "component", "buckets", "text")

    @frees_memory
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TextHasher()
        for unit in groups_of(batches, UNIT):
            second = unit["second"].to_numpy()
            if unit.num_rows > 1 and (unit["one"][0] == unit["two"][0] or 0 < second.sum() < len(second)):
                found = similar_rows(unit, second, hasher, threshold)
                if found:
                    docs = unit["doc"].combine_chunks()
                    yield pa.RecordBatch.from_arrays([docs.take(pa.array(side)) for side in zip(*found, strict=True)], names=["a", "b"])

    return with_texts.repartition(*UNIT).sortWithinPartitions(*UNIT).mapInArrow(link, "a long, b long")


def similar_rows(unit: pa.Table, second: np.ndarray, hasher: TextHasher, threshold: float) -> list[tuple[int, int]]:
    """Similar rows of a unit, one pair for each two components that they join."""
    parts = [(first + t, s) for first, _, data, offsets in text_chunks(unit["text"].cast(pa.large_string()).combine_chunks()) for t, s in [hasher.shingles(data, offsets)]]
    rows, shingles, counts = counted(*map(np.concatenate, zip(*parts, strict=True)))
    items = np.unique(shingles, return_inverse=True)[1]
    bounds, weight = np.searchsorted(rows, np.arange(unit.num_rows + 1)), np.bincount(rows, counts, unit.num_rows)
    component, bucket = unit["component"].to_numpy().copy(), unit["bucket"][0].as_py()
    buckets = unit["buckets"].combine_chunks().flatten().to_numpy().reshape(unit.num_rows, -1)
    held, found = np.zeros(len(items), counts.dtype), []
    for row in np.flatnonzero(second) if second.any() else range(unit.num_rows):
        others = np.flatnonzero(~second) if second.any() else np.arange(row + 1, unit.num_rows)
        others = others[component[others] != component[row]]
        others = others[np.minimum(weight[others], weight[row]) >= threshold * np.maximum(weight[others], weight[row])]
        if buckets.shape[1]:
            # Two texts are compared in the smallest of the buckets they share.
            same = np.where(buckets[others] == buckets[row], buckets[row], np.iinfo(np.int64).max)
            others = others[same.min(axis=1) == bucket]
        if not len(others):
            continue
        own = slice(bounds[row], bounds[row + 1])
        held[items[own]] = counts[own]
        sizes = bounds[others + 1] - bounds[others]
        at = np.arange(sizes.sum()) + np.repeat(bounds[others] - np.cumsum(sizes) + sizes, sizes)
        shared = np.bincount(np.repeat(np.arange(len(others)), sizes), np.minimum(held[items[at]], counts[at]), len(others))
        held[items[own]] = 0
        for other in others[shared >= threshold * (weight[row] + weight[others] - shared)]:
            if component[other] != component[row]:
                found.append((row, other))
                component[component == component[other]] = component[row]
    return found


def blocks_of(rows: DataFrame, group: str) -> DataFrame:
    """Rows (group, blocks): the number of blocks of bounded size that each group of (group, weight) makes."""
    most = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("weight") / BLOCK_WORDS)
    return rows.groupBy(group).agg(F.ceil(most).cast("int").alias("blocks"))


def around_pivots(pairs: DataFrame) -> DataFrame:
    """Units of work in which rows (doc, component, weight, pivot, pivot_component) meet their pivot, in blocks of bounded size."""
    blocks = blocks_of(pairs, "pivot")
    none = F.array().cast("array<long>").alias("buckets")
    members = pairs.join(blocks, "pivot").select(
        F.col("pivot").alias("bucket"), F.pmod(F.xxhash64("doc"), "blocks").cast("int").alias("one"), F.lit(-1).alias("two"), F.lit(False).alias("second"), "doc", "component", none
    )
    pivots = pairs.groupBy("pivot").agg(F.min("pivot_component").alias("component")).join(blocks, "pivot")
    return members.union(
        pivots.select("pivot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("one"), F.lit(-1), F.lit(True), "pivot", "component", none)
    )


def in_blocks(rows: DataFrame) -> DataFrame:
    """Units of work in which all rows (bucket, doc, component, weight, buckets) of a bucket meet: each pair of its blocks is one."""
    own = F.pmod(F.xxhash64("doc"), "blocks").cast("int")
    spread = rows.join(blocks_of(rows, "bucket"), "bucket").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return spread.select(
        "bucket", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), (F.col("own") > F.col("other")).alias("second"), "doc", "component", "buckets"
    )


def near_documents(documents: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text", bands: int = BANDS, band_registers: int = BAND_REGISTERS) -> DataFrame:
    """One row (key, same_as, group_id, kept) for each document.

    ``same_as`` is the smallest key with the same shingles as often, ``group_id`` the smallest key
    that links of at least ``threshold`` weighted Jaccard similarity over five-word shingles reach,
    and ``kept`` marks it. At a similarity of 0.8 two texts share a bucket with a probability of
    99.96 %. Texts without words, null ones included, link with nothing. Keys should be distinct
    and not null; other columns are ignored.
    """
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    signed = stored(sign_documents(rows, bands, band_registers), "signatures")
    same = ["same1", "same2"]
    worded = signed.where("weight > 0 and key is not null")
    classes = worded.groupBy(*same).agg(F.min("key").alias("doc"), *(F.first(c).alias(c) for c in ("weight", "sketch", "bands")))
    classes = classes.withColumn("buckets", F.transform("bands", lambda band, i: F.xxhash64(i, band))).drop("bands")
    # Most texts are alone in all their buckets, so only the others' sketches are sent on.
    entries = classes.select("doc", F.explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    places = stored(entries.join(shared, "bucket"), "shared-buckets")
    gathered = stored(places.select(F.col("doc").alias("key")).distinct(), "gathered-documents")
    met = sent_if_small(gathered)
    own = stored(own_weights(rows.join(met, "key", "left_semi")), "own-weights")
    traits = classes.join(met.withColumnRenamed("key", "doc"), "doc", "left_semi").join(own, "doc", "left").withColumn("own", F.coalesce("own", F.lit(0)))
    members = stored(places.join(traits.drop(*same), "doc"), "bucket-members")

    links, components = None, None
    pivot = F.struct("own", "doc", "component", "weight", "sketch", "buckets")
    total, most_shared = F.col("weight") + F.col("pivot.weight"), F.least(F.col("weight") - F.col("own"), F.col("pivot.weight") - F.col("pivot.own"))
    fits = (most_shared >= threshold * (total - most_shared)) & alike("sketch", "pivot.sketch", bands * band_registers, threshold)
    meet = (F.col("bucket") == F.col("met_in")) & (F.col("component") != F.col("pivot.component")) & fits
    for pivots in (*PIVOTS, None):
        known = members.withColumn("component", F.col("doc"))
        if components is not None:
            known = members.join(components.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
        # A bucket is done once all its members belong together.
        divided = known.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.min(pivot)["component"].alias("central"))
        live = stored(known.join(divided.where("least < most").select("bucket", "central"), "bucket"), "live-buckets")
        if pivots:
            chosen = live.groupBy("bucket", F.pmod(F.xxhash64("doc"), F.lit(pivots))).agg(F.min(pivot).alias("pivot")).select(F.col("bucket").alias("met_in"), "pivot")
            pairs = live.join(chosen, meet).select("doc", "component", "weight", F.col("pivot.doc").alias("pivot"), F.col("pivot.component").alias("pivot_component"))
            units = around_pivots(stored(pairs.distinct(), "pairs"))
        else:
            # Of two members that may be linked, at least one is outside the component of the central pivot.
            outside, inside = live.where("component <> central"), live.where("component = central")
            meet_here = meet & (F.array_min(F.array_intersect("buckets", "pivot.buckets")) == F.col("bucket"))
            sides = [(outside, live), (inside, outside)]
            left = [these.join(others.select(F.col("bucket").alias("met_in"), pivot.alias("pivot")), meet_here, "left_semi") for these, others in sides]
            units = in_blocks(stored(left[0].union(left[1]).select("bucket", "doc", "component", "weight", "buckets"), "members-left"))
        found = stored(links_in_units(units, rows, threshold), "similar-pairs")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            components = connected_components(links)

    grouped = classes.select(*same, "doc")
    if components is not None:
        grouped = grouped.join(components.withColumnRenamed("node", "doc"), "doc", "left")
    else:
        grouped = grouped.withColumn("component", F.lit(None).cast("long"))
    judged = signed.where("weight > 0").select("key", *same).join(grouped, same).select("key", "doc", F.coalesce("component", "doc").alias("component"))
    apart = signed.where("weight = 0 or key is null").select("key", F.col("key").alias("doc"), F.col("key").alias("component"))
    whole = judged.union(apart)
    return whole.select(F.col("key").alias(key), F.col("doc").alias("same_as"), F.col("component").alias("group_id"), F.coalesce(F.col("key") == F.col("component"), F.lit(True)).alias("kept"))
