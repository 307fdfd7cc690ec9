"""Web archives written as WARC shards whose files depend on the pages alone, and read back.

Pages are range-sorted by key and written as one gzip member each; a file is closed once it has
reached its size. Headers and digests are made anew from the payload. Tasks write under temporary
names and report their files; only files of successful tasks get their final name, and readers
go by that list.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import by_ranges, open_folder, stored

MANIFEST = pa.schema([("shard", pa.int32()), ("temporary", pa.string()), ("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
MANIFEST_COLUMNS = "shard int, temporary string, file string, records long, bytes long"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: int | None, digest: str) -> str:
    """The same page and payload always get the same record id."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}:{digest}')}>"


def warc_record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the HTTP header alone."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + (b"" if revisit else payload)
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page}")
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "X-Page-Id": "" if page is None else page,
    }
    if revisit:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to, digest), "X-Refers-To-Page-Id": refers_to}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def repeated_payloads(pages: DataFrame) -> DataFrame:
    """Rows (key, digest, first) for pages whose payload a page with a smaller key has too."""
    digests = stored(pages.select("key", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest")), "payload-digests")
    firsts = digests.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    return stored(digests.join(firsts, "digest").where("key > first").select("key", "digest", "first"), "repeated-payloads")


def write_warc(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    smallest_revisit: int = 0,
    file_bytes: int = 16 << 20,
    range_bytes: int = 128 << 20,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record for each row below the new folder ``folder``; return the list of files.

    Of the pages with equal payloads of at least ``smallest_revisit`` bytes, the one with the
    smallest key is a response and the others revisit it. Repeated rows revisit the first of them.
    A null payload is empty, a null URL is named after the page, and pages without a key are
    responses. An empty table makes no file; other columns are ignored.

    A task writes the pages of a range of ``range_bytes`` of HTML and begins a new file after each
    ``file_bytes`` compressed. HTML shrinks to less than half, so ranges should be much larger than
    files for the size to decide where most files end.
    """
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))
    nothing = F.lit(None).cast("string")
    # What a page refers to travels to its task as a row of its own, ahead of the page.
    notes = repeated_payloads(rows).select("key", nothing.alias("url"), nothing.alias("html"), "digest", "first")
    both = rows.select("*", nothing.alias("digest"), F.lit(None).cast("long").alias("first")).union(notes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        files.create_dir(path, recursive=True)
        written, sink, now, known = [], None, None, {}
        for batch in batches:
            for page, target, body, digest, first, shard in zip(*(batch.column(c) for c in ("key", "url", "html", "digest", "first", "shard")), strict=True):
                if page.as_py() != now:
                    now, known = page.as_py(), {}
                if digest.is_valid:
                    known[bytes.fromhex(digest.as_py())] = first.as_py()
                    continue
                payload = (body.as_py() or "").encode()
                sha1 = hashlib.sha1(payload).digest()
                revisit = sha1 in known and len(payload) >= smallest_revisit
                record = warc_record(now, target.as_py(), payload, base64.b32encode(sha1).decode(), known.get(sha1), revisit, date)
                if now is not None:
                    known.setdefault(sha1, now)
                if sink is None:
                    name = f"pages-{shard.as_py():05}-{len(written):05}.warc.gz"
                    written.append({"shard": shard.as_py(), "temporary": f"{name}.{uuid.uuid4().hex}.tmp", "file": name, "records": 0, "bytes": 0})
                    sink = files.open_output_stream(f"{path}/{written[-1]['temporary']}", compression=None)
                member = gzip.compress(record, mtime=0)
                sink.write(member)
                written[-1]["records"] += 1
                written[-1]["bytes"] += len(member)
                if written[-1]["bytes"] >= file_bytes:
                    sink.close()
                    sink = None
        if sink is not None:
            sink.close()
        if written:
            yield pa.RecordBatch.from_pylist(written, schema=MANIFEST)

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if files.get_file_info(f"{path}/{row['temporary']}").is_file:  # else an earlier attempt has moved it
                    files.move(f"{path}/{row['temporary']}", f"{path}/{row['file']}")
            yield batch

    ordered = by_ranges(both, F.col("html"), range_bytes).sortWithinPartitions(F.col("key"), F.col("digest").isNull(), F.col("url"), F.col("html"))
    manifest = stored(ordered.mapInArrow(write, MANIFEST_COLUMNS), "warc-files")
    return stored(manifest.mapInArrow(publish, MANIFEST_COLUMNS), "warc-manifest")


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        yield headers, stream.read(int(headers["Content-Length"]))


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """What the archives say of each page: (key, payload_bytes, payload_digest, record_type, refers_to, url)."""
    columns = pa.schema(
        [("key", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            rows = []
            with files.open_input_file(f"{path}/{name}") as source, gzip.GzipFile(fileobj=source) as stream:
                for headers, block in read_records(io.BufferedReader(stream, 1 << 20)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    page, kind = headers["X-Page-Id"], headers["WARC-Type"]
                    if kind == "response":
                        found = len(payload), payload_digest(payload), kind, None
                    else:
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        found = size, headers["WARC-Payload-Digest"].removeprefix("sha1:"), kind, int(headers["X-Refers-To-Page-Id"])
                    rows.append((int(page) if page else None, *found, headers["WARC-Target-URI"]))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), columns, strict=True)], schema=columns)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), columns, strict=True)], schema=columns)

    spread = manifest.select("file").repartition(max(1, manifest.count()), "file")
    return spread.mapInArrow(read, "key long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")
