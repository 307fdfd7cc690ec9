"""Removal of byte passages that occur earlier in the corpus, by sorting sampled suffixes.

A passage repeats if its ``span`` bytes occur before. Sorting every suffix of a corpus would move
many times its size, so suffixes are sampled by content: each window of ``span`` bytes chooses the
short gram in it whose hash is smallest. Equal windows choose at the same place, so it is enough to
sort the suffixes that start at chosen grams, and of these only the ones whose gram occurs twice.

1. Texts are written to the shared folder in chunks, once, in a form that tasks can read.
2. Chunks exchange the hashes of their chosen grams and learn which ones occur twice, and which
   are common.
3. Each chunk sorts its suffixes at those grams into runs, front-coded and dealt out by gram hash.
4. Loser trees merge the runs of each part. The prefixes they leave tell how far suffixes agree
   to the right of the gram, and the bytes kept to its left tell the rest.
5. A common gram would fill one part with the texts around it. Its windows are dealt out one by
   one instead, by their own digests, and equal ones meet there.
6. Chunks take the repeated passages out of their texts.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.loser_tree import common_prefix, merge_runs
from fleetlens.llm.shingles import BASE, mix, text_chunks
from fleetlens.llm.storage import frees_memory, open_folder, stored
from fleetlens.session import scratch_path

HASH_BYTES = 8
#: Suffixes decided at once after the merge.
GROUP_ROWS = 50_000
#: Occurrences from which on a gram is common. Up to then, its suffixes are merged in one task.
COMMON = 1_000
#: Suffixes at common grams whose windows are dealt out at once.
DEALT_ROWS = 10_000
DIGEST_BYTES = 16
CHUNK = pa.schema([("key", pa.int64()), ("text", pa.large_string())])
RUN = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), *((n, pa.binary()) for n in ("shared", "lengths", "tails", "left_lengths", "lefts", "windows", "keys", "places", "covered"))])
RUN_COLUMNS = "part int, chunk int, " + ", ".join(f"{f.name} binary" for f in RUN if f.type == pa.binary())


class GramPicker:
    """Finds the gram that each window of a text chooses."""

    def __init__(self, span: int) -> None:
        self.span, self.gram = span, span // 2
        self.choices = span - self.gram + 1
        self.values = mix(np.arange(1, 257, dtype=np.uint64))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def pick(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Chosen grams as (place, first window, last window, hash); windows lie inside one text."""
        if len(data) < self.span:
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
        if len(self.powers) < len(data):
            steps = np.full((2, len(data)), BASE, dtype=np.uint64)
            steps[1] = pow(BASE, -1, 1 << 64)
            steps[:, 0] = 1
            self.powers, self.inverses = np.multiply.accumulate(steps, axis=1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[data] * self.powers[: len(data)])])
        hashes = mix((sums[self.gram :] - sums[: -self.gram]) * self.inverses[: len(data) - self.gram + 1])
        least, place, width = hashes, np.arange(len(hashes), dtype=np.int32), 1
        while width < self.choices:
            step = min(width, self.choices - width)
            right = least[step:] < least[:-step]
            least, place = np.where(right, least[step:], least[:-step]), np.where(right, place[step:], place[:-step])
            width += step
        inside = np.zeros(len(data) + 1, dtype=np.int8)
        long = np.diff(offsets) >= self.span
        inside[offsets[:-1][long]] += 1
        inside[offsets[1:][long] - self.span + 1] -= 1
        windows = np.flatnonzero(np.cumsum(inside[: len(place)], dtype=np.int8))
        if not len(windows):
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
        chosen = place[windows]
        first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        last = np.append(first[1:], len(windows)) - 1
        at = chosen[first].astype(np.int64)
        return at, windows[first], windows[last], hashes[at]


def write_chunks(rows: DataFrame, folder: str, chunk_bytes: int) -> DataFrame:
    """Texts of ``rows`` (key, text) as Arrow files; one row (chunk, file) for each, numbered from 0."""

    @frees_memory
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        files.create_dir(path, recursive=True)
        waiting: list[pa.RecordBatch] = []

        def save() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.arrow"
            with files.open_output_stream(f"{path}/{name}") as out, pa.ipc.new_file(out, CHUNK, options=pa.ipc.IpcWriteOptions(compression="zstd")) as sink:
                sink.write_table(pa.Table.from_batches(waiting).cast(CHUNK).combine_chunks())
            return pa.RecordBatch.from_pydict({"file": [name]})

        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                waiting.append(batch.slice(start, 200))
                if sum(b.get_total_buffer_size() * b.num_rows / batch.num_rows for b in waiting) >= chunk_bytes:
                    yield save()
                    waiting = []
        if waiting:
            yield save()

    names = stored(rows.mapInArrow(write, "file string"), "chunk-names")
    return stored(names.select((F.row_number().over(Window.orderBy("file")) - 1).alias("chunk"), "file"), "chunks")


def read_chunk(folder: str, name: str) -> pa.Table:
    files, path = open_folder(folder)
    with files.open_input_file(f"{path}/{name}") as source:
        return pa.ipc.open_file(source).read_all().combine_chunks()


def picked_grams(table: pa.Table, picker: GramPicker) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, int, tuple]]:
    """For slices of a chunk: rows, bytes, offsets, where the slice starts in the chunk, and the chosen grams."""
    base = 0
    for start, end, data, offsets in text_chunks(table["text"].combine_chunks() if table.num_rows else pa.array([], pa.large_string())):
        yield start, end, data, offsets, base, picker.pick(data, offsets)
        base += len(data)


def repeated_grams(chunks: DataFrame, folder: str, span: int, parts: int) -> DataFrame:
    """Rows (chunk, grams, common): hashes of chosen grams in a chunk that occur twice in the corpus, and of the common ones."""

    @frees_memory
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        picker = GramPicker(span)
        for row in (r for batch in batches for r in batch.to_pylist()):
            grams = np.concatenate([np.zeros(0, np.uint64), *(g[-1][3] for g in picked_grams(read_chunk(folder, row["file"]), picker))])
            grams, counts = np.unique(grams, return_counts=True)
            part = (grams % np.uint64(parts)).astype(np.int64)
            for p in range(parts):
                own = part == p
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array([p], pa.int32()), "chunk": pa.array([row["chunk"]], pa.int32()), "once": [grams[own & (counts == 1)].tobytes()], "often": [grams[own & (counts > 1)].tobytes()], "times": [counts[own & (counts > 1)].tobytes()]}
                )

    @frees_memory
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in batch.to_pylist()]
        grams = [np.frombuffer(r["once"] + r["often"], dtype=np.uint64) for r in rows]
        if rows:
            times = [np.append(np.ones(len(r["once"]) // HASH_BYTES, np.int64), np.frombuffer(r["times"], dtype=np.int64)) for r in rows]
            found, which = np.unique(np.concatenate(grams), return_inverse=True)
            total = np.bincount(which, np.concatenate(times), len(found))
            twice, common = found[total > 1], found[total >= COMMON]
            for row, own in zip(rows, grams, strict=True):
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([row["chunk"]], pa.int32()), "grams": [own[np.isin(own, twice)].tobytes()], "common": [own[np.isin(own, common)].tobytes()]})

    sent = chunks.repartitionById(parts, "chunk").mapInArrow(hashes, "part int, chunk int, once binary, often binary, times binary")
    return sent.repartitionById(parts, "part").mapInArrow(match, "chunk int, grams binary, common binary")


def front_coded(items: list[tuple[bytes, bytes, int, int]]) -> dict[str, bytes]:
    """Columns of a run: each suffix without the prefix it shares with the one before."""
    before, shared, tails = b"", bytearray(), []
    for suffix, *_ in items:
        known = common_prefix(before, suffix)
        shared.append(known)
        tails.append(suffix[known:])
        before = suffix
    return {
        "shared": bytes(shared),
        "lengths": bytes(map(len, tails)),
        "tails": b"".join(tails),
        "left_lengths": bytes(len(i[1]) for i in items),
        "lefts": b"".join(i[1] for i in items),
        "keys": np.array([i[2] for i in items], dtype=np.int64).tobytes(),
        "places": np.array([i[3] for i in items], dtype=np.int64).tobytes(),
    }


def run_of(row: dict) -> Iterator[tuple[int, bytes, tuple[bytes, int, int, int]]]:
    """The suffixes of a front-coded run, with (bytes to the left, key, chunk, place)."""
    before, at, left_at = b"", 0, 0
    keys, places = (np.frombuffer(row[c], dtype=np.int64).tolist() for c in ("keys", "places"))
    for known, length, left, key, place in zip(row["shared"], row["lengths"], row["left_lengths"], keys, places, strict=True):
        before = before[:known] + row["tails"][at : at + length]
        yield known, before, (row["lefts"][left_at : left_at + left], key, row["chunk"], place)
        at, left_at = at + length, left_at + left


def later_windows(digests: bytes, keys: np.ndarray, chunks: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each window equals one with a smaller (key, chunk, place)."""
    a, b = np.frombuffer(digests, dtype=np.uint64).reshape(-1, 2).T
    order = np.lexsort((places, chunks, keys, b, a))
    later = np.zeros(len(order), dtype=bool)
    later[order[1:]] = (a[order[1:]] == a[order[:-1]]) & (b[order[1:]] == b[order[:-1]])
    return later


def covered_by(places: np.ndarray, span: int) -> np.ndarray:
    """Places and lengths of the passages that windows at ``places`` make up."""
    places = np.sort(places)
    first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    return np.column_stack([places[first], np.diff(first, append=len(places)) + span - 1])


def dealt_windows(items: list[tuple[bytes, bytes, int, int]], chunk: int, span: int, parts: int) -> Iterator[dict]:
    """Rows like those of runs, with the windows of suffixes instead: of equal ones the first, and the others as covered."""
    texts = [left + suffix[HASH_BYTES:] for suffix, left, *_ in items]
    counts = np.array([len(t) - span + 1 for t in texts])
    digests = b"".join(hashlib.blake2b(t[i : i + span], digest_size=DIGEST_BYTES).digest() for t in texts for i in range(len(t) - span + 1))
    keys = np.repeat(np.array([i[2] for i in items], dtype=np.int64), counts)
    starts = np.array([i[3] - len(i[1]) for i in items], dtype=np.int64) - np.cumsum(counts) + counts
    places = np.repeat(starts, counts) + np.arange(len(keys))
    later = later_windows(digests, keys, np.zeros(len(keys), np.int32), places)
    yield {"part": chunk % parts, "chunk": chunk, **front_coded([]), "covered": covered_by(places[later], span).tobytes()}
    windows = np.frombuffer(digests, dtype=np.uint64).reshape(-1, 2)
    part = ((windows[:, 0] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    sent = np.flatnonzero(~later)
    sent = sent[np.argsort(part[sent], kind="stable")]
    for own in np.split(sent, np.flatnonzero(np.diff(part[sent])) + 1):
        yield {"part": int(part[own[0]]), "chunk": chunk, "windows": windows[own].tobytes(), "keys": keys[own].tobytes(), "places": places[own].tobytes(), "covered": b""}


def sorted_runs(chunks: DataFrame, grams: DataFrame, folder: str, span: int, parts: int, count: int) -> DataFrame:
    """Runs of the suffixes at repeated grams, one for each chunk and part of the hashes.

    Of suffixes that agree in all their windows only the first of a chunk travels. The others
    repeat it, which ``covered`` says as places and lengths in the chunk. For common grams there
    are rows with windows instead of suffixes, in the part of each window's digest.
    """

    @frees_memory
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        picker, names, known, often = GramPicker(span), {}, defaultdict(list), defaultdict(list)
        for row in (r for batch in batches for r in batch.to_pylist()):
            if row["file"]:
                names[row["chunk"]] = row["file"]
            else:
                known[row["chunk"]].append(np.frombuffer(row["grams"], dtype=np.uint64))
                often[row["chunk"]].append(np.frombuffer(row["common"], dtype=np.uint64))
        for chunk, name in names.items():
            table, (twice, common) = read_chunk(folder, name), (np.concatenate([np.zeros(0, np.uint64), *x[chunk]]) for x in (known, often))
            by_part: dict[int, list] = defaultdict(list)
            for start, _, data, offsets, base, (at, first, last, hashes) in picked_grams(table, picker):
                own = np.isin(hashes, twice)
                at, first, last, hashes = at[own], first[own], last[own], hashes[own]
                documents = table["key"].take(pa.array(start + np.searchsorted(offsets, at, side="right") - 1)).fill_null(np.iinfo(np.int64).min).to_pylist()
                body, part = data.tobytes(), (hashes % np.uint64(parts)).astype(np.int64)  # the low bits: chosen hashes are small
                part[np.isin(hashes, common)] = parts  # no part of its own: dealt out below
                marks = hashes.astype(">u8").tobytes()
                for i, (q, s, e, key, p) in enumerate(zip(at.tolist(), first.tolist(), last.tolist(), documents, part.tolist(), strict=True)):
                    by_part[p].append((marks[8 * i : 8 * i + 8] + body[q : e + span], body[s:q], key, base + q))
            for p, items in by_part.items():
                items.sort()
                sent, covered = [], []
                for item in items:
                    if sent and item[:2] == sent[-1][:2]:
                        covered += [item[3] - len(item[1]), len(item[1]) + len(item[0]) - HASH_BYTES]
                    else:
                        sent.append(item)
                # What copies at common grams cover goes by chunk, in a row without suffixes.
                run = {"part": chunk % parts if p == parts else p, "chunk": chunk, **front_coded([] if p == parts else sent), "covered": np.array(covered, dtype=np.int64).tobytes()}
                yield pa.RecordBatch.from_pylist([run], schema=RUN)
                for start in range(0, len(sent) if p == parts else 0, DEALT_ROWS):
                    yield from (pa.RecordBatch.from_pylist([row], schema=RUN) for row in dealt_windows(sent[start : start + DEALT_ROWS], chunk, span, parts))

    nothing = F.lit(None)
    both = chunks.select("chunk", "file", *(nothing.cast("binary").alias(c) for c in ("grams", "common"))).union(grams.select("chunk", nothing.cast("string"), "grams", "common"))
    return both.repartitionById(count, "chunk").mapInArrow(sort, RUN_COLUMNS)


def repeated_windows(shared: np.ndarray, sizes: np.ndarray, lefts: list[bytes], order: np.ndarray, span: int, choices: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of repeated windows of merged suffixes, as (suffix, bytes to the left of the gram at the first and last window).

    A window is told by how many bytes it has to the left of its gram. Two windows with as many are
    equal if their suffixes agree in the bytes that remain and the bytes to the left are the same.
    """
    n = len(sizes)
    left_sizes = np.array([len(x) for x in lefts])
    left = np.frombuffer(b"".join(x.rjust(choices, b"\0") for x in lefts), dtype=np.uint8).reshape(n, choices)
    repeated = np.zeros((n, choices + 1), dtype=bool)
    behind = np.zeros(n, np.uint64)
    for taken in range(choices):
        if taken:
            behind = mix(behind + left[:, choices - taken] + np.uint64(1))
        group = np.cumsum(shared < span - taken).astype(np.uint64) + np.uint64(1 << 32)  # never takes the value of a byte
        here = order[(taken <= left_sizes[order]) & (sizes[order] >= span - taken)]
        alike = mix(behind[here] + mix(group[here]))
        _, first = np.unique(alike, return_index=True)
        later = np.ones(len(here), dtype=bool)
        later[first] = False
        repeated[here[later], taken] = True
    edges = np.diff(repeated.astype(np.int8), axis=1, prepend=0)
    suffix, least = np.nonzero(edges == 1)
    _, most = np.nonzero(edges == -1)
    return suffix, most - 1, least


def merged_repeats(runs: DataFrame, span: int, parts: int) -> DataFrame:
    """Rows (chunk, covered): places and lengths of repeated bytes in a chunk."""

    @frees_memory
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choices, gram = GramPicker(span).choices, GramPicker(span).gram
        rows = [r for batch in batches for r in batch.to_pylist()]
        found: dict[int, list[np.ndarray]] = defaultdict(list)
        for row in rows:
            found[row["chunk"]].append(np.frombuffer(row["covered"], dtype=np.int64).reshape(-1, 2))

        def decide(group: list) -> None:
            shared, sizes = (np.array(x) - HASH_BYTES for x in ([g[0] for g in group], [len(g[1]) for g in group]))
            lefts, keys, chunk, places = zip(*(g[2] for g in group), strict=True)
            chunk, places = np.array(chunk), np.array(places)
            suffix, most, least = repeated_windows(shared, sizes, lefts, np.lexsort((places, chunk, np.array(keys))), span, choices)
            covered = np.column_stack([places[suffix] - most, most - least + span])
            for c in np.unique(chunk[suffix]):
                found[int(c)].append(covered[chunk[suffix] == c])

        dealt = [row for row in rows if row["windows"]]
        if dealt:
            keys, places = (np.concatenate([np.frombuffer(row[c], dtype=np.int64) for row in dealt]) for c in ("keys", "places"))
            chunk = np.repeat([row["chunk"] for row in dealt], [len(row["keys"]) // 8 for row in dealt])
            later = later_windows(b"".join(row["windows"] for row in dealt), keys, chunk, places)
            for c in np.unique(chunk[later]):
                found[int(c)].append(covered_by(places[later & (chunk == c)], span))

        group: list = []
        for item in merge_runs([run_of(row) for row in rows if not row["windows"]]):
            if len(group) >= GROUP_ROWS and item[0] < HASH_BYTES + gram:
                decide(group)
                group = []
            group.append(item)
        if group:
            decide(group)
        for chunk, covered in found.items():
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()), "covered": [np.concatenate(covered).tobytes()]})

    return runs.repartitionById(parts, "part").mapInArrow(merge, "chunk int, covered binary")


def without_repeats(documents: DataFrame, span: int = 100, key: str = "doc_id", text: str = "text", chunk_bytes: int = 16 << 20) -> DataFrame:
    """One row (key, n_bytes, n_removed, n_spans, kept_sha256, text) for each document.

    Removed is each byte in a string of ``span`` bytes that starts earlier too: in a document with a
    smaller key, or further ahead in the same one. Strings overlap, lie inside one document and are
    judged on the text as given. The checksum is that of the remaining bytes; in ``text`` a
    character that lost some of its bytes is gone. Null texts are empty. Of documents with the
    same key either may count as the earlier. ``span`` is between 2 and 200. Other columns are ignored.
    """
    folder = scratch_path(documents.sparkSession, "text-chunks")
    rows = documents.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    chunks = write_chunks(rows, folder, chunk_bytes)
    count = max(1, chunks.count())
    parts = 2 * count + 10
    grams = stored(repeated_grams(chunks, folder, span, parts), "repeated-grams")
    repeats = stored(merged_repeats(sorted_runs(chunks, grams, folder, span, parts, count), span, parts), "repeats")

    @frees_memory
    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, covered = {}, defaultdict(list)
        for row in (r for batch in batches for r in batch.to_pylist()):
            if row["file"]:
                names[row["chunk"]] = row["file"]
            else:
                covered[row["chunk"]].append(np.frombuffer(row["covered"], dtype=np.int64).reshape(-1, 2))
        for chunk, name in names.items():
            table = read_chunk(folder, name)
            spans = np.concatenate([np.zeros((0, 2), np.int64), *covered[chunk]])
            spans = spans[np.argsort(spans[:, 0])]
            base = 0
            for start, end, data, offsets in text_chunks(table["text"].combine_chunks()):
                own = spans[np.searchsorted(spans[:, 0], base) : np.searchsorted(spans[:, 0], base + len(data))] - [base, 0]
                depth = np.bincount(own[:, 0], minlength=len(data) + 1) - np.bincount(own.sum(axis=1), minlength=len(data) + 1)
                keep, out = np.cumsum(depth)[: len(data)] == 0, []
                for a, b in zip(offsets.tolist(), offsets[1:].tolist(), strict=False):
                    kept = keep[a:b]
                    rest = data[a:b][kept].tobytes()
                    n_spans = int(np.count_nonzero(kept[:-1] & ~kept[1:])) + int(b > a and not kept[0])
                    out.append((b - a, b - a - len(rest), n_spans, hashlib.sha256(rest).hexdigest(), rest.decode(errors="ignore")))
                yield pa.RecordBatch.from_arrays(
                    [table["key"].slice(start, end - start).combine_chunks(), *map(pa.array, zip(*out, strict=True))], names=["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]
                )
                base += len(data)

    nothing = F.lit(None)
    both = chunks.select("chunk", "file", nothing.cast("binary").alias("covered")).union(repeats.select("chunk", nothing.cast("string"), "covered"))
    cleaned = both.repartitionById(count, "chunk").mapInArrow(take_out, "key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
    return cleaned.withColumnRenamed("key", key)
