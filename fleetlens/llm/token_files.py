"""Token ids as Arrow files of equal-length sequences, with a mask and an index of documents.

A shard is a pair of Arrow files. The first holds the shard's ids as one stream, cut into
fixed-size lists with a mask that is false on the padding behind the last id; a memory-mapped
reader gets any sequence without copying or decoding. The second says where each document lies.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import by_ranges, open_folder, stored
from fleetlens.llm.tokens import word_encoder

INDEX = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
SHARD = pa.schema([("shard", pa.int64()), ("sequences", pa.string()), ("documents", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
SHARD_COLUMNS = "shard long, sequences string, documents string, n_docs long, n_tokens long"
ROWS_AT_ONCE = 256


def sequence_schema(length: int, largest_id: int) -> pa.Schema:
    """Ids take 16 bits if the largest one fits, else 32."""
    ids = pa.uint16() if largest_id < 1 << 16 else pa.uint32()
    return pa.schema([("input_ids", pa.list_(ids, length)), ("attention_mask", pa.list_(pa.bool_(), length))])


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, length: int = 2048, end_id: int = 2, key: str = "doc_id", text: str = "text", shard_bytes: int = 64 << 20
) -> DataFrame:
    """Write all documents in ascending key order below ``folder``; return the list of shards.

    The list names the files of those tasks that Spark counts as successful. A task that is run
    again writes new files, so what a lost one left behind is never read. Null and empty texts
    consist of the end id; null keys come first. An empty table makes no shard.
    """
    import numpy as np

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, end_id)
        schema = sequence_schema(length, max(end_id, *encoder.tokenizer.get_vocab().values()))
        id_type = schema.field("input_ids").type.value_type.to_pandas_dtype()
        files, path = open_folder(folder)
        names, index, total, shard, waiting, held = [], [], 0, None, [], 0
        sink = writer = None

        def flush(ids: np.ndarray, padding: int = 0) -> None:
            mask = np.ones(len(ids) + padding, dtype=bool)
            mask[len(ids) :] = False
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (np.pad(ids, (0, padding)), mask)]
            writer.write_batch(pa.RecordBatch.from_arrays(lists, schema=schema))

        for batch in batches:
            for doc, body, shard in zip(batch.column("key").to_pylist(), batch.column("text"), batch.column("shard").to_pylist(), strict=True):
                if writer is None:
                    files.create_dir(path, recursive=True)
                    names = [f"shard-{shard:06}-{uuid.uuid4().hex}.{kind}.arrow" for kind in ("sequences", "documents")]
                    sink = files.open_output_stream(f"{path}/{names[0]}")
                    writer = pa.ipc.new_file(sink, schema)
                ids = np.frombuffer(encoder.encode(body.as_py()), dtype="<u4").astype(id_type)
                index.append((doc, total, len(ids)))
                total += len(ids)
                waiting.append(ids)
                held += len(ids)
                if held >= ROWS_AT_ONCE * length:
                    joined = np.concatenate(waiting)
                    full = len(joined) // length * length
                    flush(joined[:full])
                    waiting, held = [joined[full:]], len(joined) - full
        if writer is None:
            return
        if held:
            flush(np.concatenate(waiting), -held % length)
        writer.close()
        sink.close()
        with files.open_output_stream(f"{path}/{names[1]}") as out, pa.ipc.new_file(out, INDEX) as listing:
            listing.write_table(pa.table([pa.array(c, pa.int64()) for c in zip(*index, strict=True)], schema=INDEX), max_chunksize=50_000)
        yield pa.RecordBatch.from_pylist([{"shard": shard, "sequences": names[0], "documents": names[1], "n_docs": len(index), "n_tokens": total}], schema=SHARD)

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = by_ranges(rows, F.col("text"), shard_bytes).sortWithinPartitions("key", "text")
    return stored(ordered.mapInArrow(write, SHARD_COLUMNS), "token-shards")


def read_documents(shards: DataFrame, folder: str) -> DataFrame:
    """What the files hold of each document: (key, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before it, those of earlier shards included. The
    checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    listed = shards.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    columns = pa.schema([*INDEX, ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with files.open_input_file(f"{path}/{shard['sequences']}") as source, files.open_input_file(f"{path}/{shard['documents']}") as listing:
                sequences, index = pa.ipc.open_file(source), pa.ipc.open_file(listing)
                stream = (sequences.get_batch(i).column("input_ids").flatten().to_numpy() for i in range(sequences.num_record_batches))
                ids, at = next(stream), 0
                for i in range(index.num_record_batches):
                    part, sums = index.get_batch(i), []
                    for left in part.column("n_tokens").to_pylist():
                        crc = 0
                        while left:
                            if at == len(ids):
                                ids, at = next(stream), 0
                            taken = ids[at : at + left]
                            crc = zlib.crc32(taken.astype("<u4").tobytes(), crc)
                            at, left = at + len(taken), left - len(taken)
                        sums.append(crc)
                    starts = pc.add(part.column("start"), shard["before"])
                    yield pa.RecordBatch.from_arrays([part.column("key"), starts, part.column("n_tokens"), pa.array(sums, pa.int64())], schema=columns)

    count = max(1, shards.count())
    return listed.repartitionById(count, F.col("shard").cast("int")).mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")


def sequence_at(path: str, number: int, length: int = 2048):
    """Ids and mask of one sequence of a local file, as views of the memory-mapped file."""
    with pa.memory_map(path) as source:
        reader = pa.ipc.open_file(source)
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            if number < batch.num_rows:
                return tuple(batch.column(name)[number].values for name in ("input_ids", "attention_mask"))
            number -= batch.num_rows
    raise IndexError("no such sequence")
