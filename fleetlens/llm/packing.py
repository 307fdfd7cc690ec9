"""Packing of token sequences to a fixed length, by shortest pack first over the length histogram.

The packing is planned on how many pieces there are of each length, not on the pieces: lengths are
placed longest first, each into the packs that are shortest so far. The plan is a list of patterns
with counts, and its size depends on the sequence length alone. Pieces then find their place by
their rank among the pieces of equal length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import frees_memory, stored
from fleetlens.llm.tokens import ID_BYTES, word_encoder

PIECE = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns as (number of packs, lengths in each), for a histogram of lengths up to ``capacity``."""
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    shortest: list[int] = []

    def put(count: int, lengths: tuple[int, ...]) -> None:
        total = sum(lengths)
        if not open_packs[total]:
            heapq.heappush(shortest, total)
        open_packs[total].append((count, lengths))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not shortest or shortest[0] + length > capacity:
                fresh = -(-left // (capacity // length))
                put(fresh, (length,))
                left -= fresh
                continue
            total = shortest[0]
            count, lengths = open_packs[total].pop()
            if not open_packs[total]:
                heapq.heappop(shortest)
            taken = min(count, left)
            if taken < count:
                put(count - taken, lengths)
            put(taken, (*lengths, length))
            left -= taken
    return [pack for total in sorted(open_packs, reverse=True) for pack in open_packs[total]]


def token_pieces(documents: DataFrame, key: str, text: str, tokenizer: str, end_id: int, capacity: int, keep_ids: bool) -> DataFrame:
    """Documents as token ids, cut after every ``capacity`` ids; one row for each piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, step = word_encoder(tokenizer, end_id), capacity * ID_BYTES
        for batch in batches:
            rows = []
            for doc, body in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                ids = encoder.encode(body.as_py())
                for at in range(0, len(ids), step):
                    piece = ids[at : at + step]
                    rows.append((doc, at // ID_BYTES, len(piece) // ID_BYTES, zlib.crc32(piece), len(ids) // ID_BYTES, piece if keep_ids else None))
            for at in range(0, len(rows), 5000):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[at : at + 5000], strict=True), PIECE, strict=True)], schema=PIECE)

    chosen = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return chosen.mapInArrow(frees_memory(cut, keeps=word_encoder), "key long, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2, key: str = "doc_id", text: str = "text", keep_ids: bool = False
) -> DataFrame:
    """One row for each piece of a document, with the sequence and offset it is packed at.

    A document's ids end with ``end_id``; null and empty texts consist of it alone. Pieces follow
    each other in a sequence without gaps, and a sequence is padded behind its last piece. Pieces
    of equal length, repeated rows included, are interchangeable and placed by document and start.
    With ``keep_ids`` the ids of each piece are returned too, as little-endian unsigned 32-bit
    integers. An empty table gives an empty result; other columns are ignored.
    """
    pieces = token_pieces(documents, key, text, tokenizer, end_id, capacity, keep_ids)
    pieces = stored(pieces.withColumn("part", F.spark_partition_id()), "pieces")

    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    inside = Window.partitionBy("part", "length").orderBy("key", "start", "ids_crc32")
    ranked = pieces.withColumn("nth", F.row_number().over(inside) - 1).join(firsts, ["part", "length"])

    slots = slot_table(plan_packs(histogram, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import numpy as np
        import pandas as pd

        lengths, ranks, sequences, offsets = slots
        at = np.searchsorted(lengths * RANKS + ranks, length.to_numpy() * RANKS + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - ranks[at], "offset": offsets[at]})

    placed = ranked.withColumn("place", place("length", F.col("first") + F.col("nth")))
    columns = [F.col("key").alias(key), "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset"]
    return placed.select(*columns, *["ids"] * keep_ids)


#: Above any rank, and small enough that a length times it fits into 64 bits.
RANKS = 1 << 44


def slot_table(packs: list[tuple[int, tuple[int, ...]]]):
    """Where the pieces of each length go: from which rank on, to which first sequence, at which offset.

    A pattern used n times takes n pieces in a row for each of its slots.
    """
    import numpy as np

    given: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for count, lengths in packs:
        offset = 0
        for length in lengths:
            rows.append((length, given[length], sequence, offset))
            given[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T
