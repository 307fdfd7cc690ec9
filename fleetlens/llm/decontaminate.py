"""Benchmark passages inside documents, by SimHash fingerprints of item-sized windows.

Every window of a document that is as long as a benchmark item and shares a word shingle with it
gets a 64-bit SimHash. Fingerprints are cut into blocks; if two differ in at most ``RADIUS`` bits,
then some block of theirs differs in at most one bit. Items are filed under each block value and
its neighbours at one bit, so equal blocks fetch all items within the radius. The exact weighted
similarity of the shingles decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import sent_if_small, stored

SHINGLE_WORDS = 5
#: Bits of each block of a fingerprint, from the lowest on.
BLOCK_BITS = (7, 7, 7, 7, 6, 6, 6, 6, 6, 6)
RADIUS = 2 * len(BLOCK_BITS) - 1


def block_masks() -> list[int]:
    """The bits of each block, as signed 64-bit numbers."""
    masks, low = [], 0
    for bits in BLOCK_BITS:
        mask = ((1 << bits) - 1) << low
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
        low += bits
    return masks


def shingle_hashes(texts: DataFrame) -> DataFrame:
    """``text`` replaced by ``shingles``, the hashes of all runs of five words, in order.

    Words are runs of letters and digits in lower case. Texts of fewer than five words have none.
    """
    words = texts.withColumn("words", F.transform(F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))).drop("text")
    starts = F.when(F.size("words") >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS)).otherwise(F.array().cast("array<int>"))
    return words.withColumn("shingles", F.transform(starts, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(SHINGLE_WORDS))))).drop("words")


def simhash(shingles: str) -> Column:
    """Fingerprint of an array of hashes: a bit is set if more than half of them, repeats included, have it."""
    return F.expr(f"""
        aggregate(sequence(0, 63), 0L, (found, bit) -> found | if(
            2 * aggregate({shingles}, 0, (n, hash) -> n + getbit(hash, bit)) > size({shingles}), shiftleft(1L, bit), 0L))
    """)


def weighted_similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two arrays, with the number of repeats as weight."""
    shared = F.expr(f"""
        aggregate(array_intersect({a}, {b}), 0, (n, x) -> n + least(size(filter({a}, y -> y = x)), size(filter({b}, y -> y = x))))
    """)
    return shared / (F.size(a) + F.size(b) - shared)


def benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row (key, item_key, similarity, start_word, n_words) for each item found in a document.

    The best window is reported, and of equal ones the first. Its similarity, over five-word
    shingles weighted by their number, is at least ``threshold``. A document shorter than an item is
    one window. Items and texts of fewer than five words, null ones included, match nothing.
    Repeated items are reported one by one, repeated documents once. Other columns are ignored.

    At a similarity of 0.8 a window and its item differ in 10 of 64 fingerprint bits on average,
    and by more than the radius of 19 once in a thousand times.
    """
    docs = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    items = stored(shingle_hashes(benchmark.select(F.col(item_key).alias("item"), F.col(item_text).alias("text"))), "benchmark")
    items = items.withColumnRenamed("shingles", "item_shingles").withColumn("length", F.size("item_shingles")).where("length > 0")

    seeds = stored(items.select("length", F.explode("item_shingles").alias("shingle")).distinct(), "benchmark-shingles")
    # Not posexplode: Spark would filter empty arrays first, and hash every text again for that.
    placed = shingle_hashes(docs).select("doc", F.posexplode_outer("shingles").alias("at", "shingle"))
    hits = stored(placed.join(sent_if_small(seeds), "shingle").select("doc", "at", "length").distinct(), "benchmark-hits")

    # Windows that hold a hit, by their first shingle. A document that ends before the item does is one window.
    ranges = hits.groupBy("doc").agg(F.collect_set(F.struct("length", "at")).alias("hits"))
    touched = stored(hits.select("doc").distinct(), "touched-documents")
    near = shingle_hashes(docs.join(sent_if_small(touched), "doc", "left_semi")).join(ranges, "doc")
    starts = """
        array_distinct(flatten(transform(hits, hit -> transform(
            sequence(least(greatest(hit.at - hit.length + 1, 0), greatest(size(shingles) - hit.length, 0)), least(hit.at, greatest(size(shingles) - hit.length, 0))),
            start -> struct(hit.length AS length, start AS start)))))
    """
    cut = near.withColumn("starts", F.expr(starts)).select(
        "doc", F.explode(F.expr("transform(starts, w -> struct(w.length AS length, w.start AS start, slice(shingles, w.start + 1, w.length) AS window))")).alias("w")
    )
    windows = stored(cut.select("doc", "w.*").withColumn("print", simhash("window")), "benchmark-windows")

    masks = block_masks()
    bits = [*(1 << i for i in range(63)), -(1 << 63)]
    flips = F.array(*(F.array(F.lit(0).cast("long"), *(F.lit(b).cast("long") for b in bits if b & m == b)) for m in masks))

    def blocks(fingerprint: str) -> Column:
        return F.array(*(F.col(fingerprint).bitwiseAND(F.lit(m)) for m in masks))

    filed = (
        items.withColumn("item_print", simhash("item_shingles"))
        .select("*", F.posexplode(blocks("item_print")).alias("block", "value"))
        .select("*", F.explode(F.get(flips, F.col("block"))).alias("flip"))
        .withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
    )
    differing = F.col("print").bitwiseXOR(F.col("item_print"))
    first_block = F.coalesce(*(F.when(F.bit_count(differing.bitwiseAND(F.lit(m))) <= 1, F.lit(i)) for i, m in enumerate(masks)))
    candidates = (
        windows.select("*", F.posexplode(blocks("print")).alias("block", "value"))
        .join(filed.select("item", "item_print", "item_shingles", "length", "block", "value"), ["length", "block", "value"])
        .where((F.bit_count(differing) <= RADIUS) & (first_block == F.col("block")))
    )
    found = candidates.withColumn("similarity", weighted_similarity("window", "item_shingles")).where(F.col("similarity") >= threshold)
    best = found.groupBy("doc", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"), F.size("window").alias("n"))).alias("best"))
    return best.select(
        F.col("doc").alias(key), F.col("item").alias(item_key), "best.similarity", (-F.col("best.before")).alias("start_word"), (F.col("best.n") + SHINGLE_WORDS - 1).alias("n_words")
    )
