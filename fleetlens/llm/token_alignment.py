"""Which tokens of two tokenizers cover the same bytes, and how often in the whole corpus.

Texts are shuffled whole, so that equal ones meet and each distinct text is tokenized and aligned
once; its number of copies weighs what it adds to the corpus-wide counts of linked ids. Every
document then gets the measures of its text.

Texts with their distinct id pairs are held in blocks of bounded size. The corpus-wide counts come
back once for each block that needs them, not once for each text, so the most common pair makes as
many rows as there are blocks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import frees_memory, kept_by_worker, stored
from fleetlens.llm.tokens import byte_signs

#: A single space between other characters. Neither tokenizer lets a token reach across the place before it.
CUT = re.compile(r"(?<=\S) (?=\S)")
PROBE = "It's 12,5 % of a  test\n\n  for\tspaces ... ünder_scores, 漢字 and 😀 signs too: x=1; (y) 'll  "
#: Characters of a text that are aligned at once, up to the next cut.
SEGMENT = 1 << 20
#: Bytes of aligned pieces that a Python worker remembers, and the longest piece among them.
REMEMBERED_BYTES = 200 << 20
REMEMBERED_LENGTH = 64
BLOCK_BYTES = 32 << 20
SENT_AT_ONCE = 16 << 20
PAIR = 1 << 32
#: A text with a larger share of all rows than one in this number is joined by broadcast, so there are never more of them than that.
MOST_HOT = 1000

Piece = tuple[str, bytes, int, int, int]


class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a sentence-piece model (B) that puts a space before texts."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        import numpy as np
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        signs = {byte: byte for byte in range(256)} | {sign: byte for byte, sign in byte_signs().items()}
        vocabulary = {i: bytes(signs[ord(c)] for c in token) for token, i in self.a.get_vocab().items()}
        self.bytes_a = [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]
        named = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(name[1:-1], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in named]
        self.lengths_a, self.lengths_b = (np.array([*map(len, tokens)]) for tokens in (self.bytes_a, self.bytes_b))
        # How each id is written inside its group and at its end.
        self.written = [f"{i}{sign}" for tokens, end in ((self.bytes_a, "|"), (self.bytes_b, ";")) for i in range(len(tokens)) for sign in (",", end)]
        self.known: dict[str, Piece | None] = {}
        self.earlier: dict[str, Piece | None] = {}
        self.size = 0
        across = any("▁" in name.lstrip("▁") for _, name in named)
        self.cuts = not across and self.ids(PROBE) == tuple(sum(ids, []) for ids in zip(*map(self.ids, CUT.split(PROBE)), strict=True))

    def ids(self, text: str) -> tuple[list[int], list[int]]:
        return self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, self.b.encode(text, num_threads=1)

    def aligned(self, pieces: list[str]) -> list[Piece | None]:
        """Groups as text, linked pairs as 64-bit numbers, and the numbers of tokens and groups of each piece; None if it loses bytes.

        Several pieces are encoded as one text, so they must not begin or end with white space.
        """
        import numpy as np

        text = " ".join(pieces)
        ids_a, ids_b = self.ids(text)
        if not b"".join(map(self.bytes_a.__getitem__, ids_a)) == b"".join(map(self.bytes_b.__getitem__, ids_b)) == b" " + text.encode():
            return [None] if len(pieces) == 1 else [self.aligned([piece])[0] for piece in pieces]
        a, b = np.array(ids_a), np.array(ids_b)
        ends_a, ends_b = self.lengths_a[a].cumsum(), self.lengths_b[b].cumsum()
        # Each stretch between two ends of either side lies in one token of each, which makes a link.
        ends = np.union1d(ends_a, ends_b)
        last_a, last_b = ends_b[np.searchsorted(ends_b, ends_a)] == ends_a, ends_a[np.searchsorted(ends_a, ends_b)] == ends_b
        links = a[np.searchsorted(ends_a, ends)] * PAIR + b[np.searchsorted(ends_b, ends)]
        # Write the A tokens of a group before its B tokens.
        groups_a, groups_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.argsort(np.concatenate([2 * groups_a, 2 * groups_b + 1]), kind="stable")
        codes = np.concatenate([2 * a + last_a, 2 * (len(self.bytes_a) + b) + last_b])[order]
        written = [*map(self.written.__getitem__, codes.tolist())]

        behind = np.cumsum([len(piece.encode()) + 1 for piece in pieces])
        upto = [np.searchsorted(found, behind, side="right").tolist() for found in (ends, ends_a, ends_b, ends_a[last_a])]
        result, link, token_a, token_b, group = [], 0, 0, 0, 0
        for next_link, next_a, next_b, next_group in zip(*upto, strict=True):
            groups = "".join(written[token_a + token_b : next_a + next_b])[:-1]
            result.append((groups, links[link:next_link].tobytes(), next_a - token_a, next_b - token_b, next_group - group))
            link, token_a, token_b, group = next_link, next_a, next_b, next_group
        return result

    def learn(self, new: list[str]) -> dict[str, Piece | None]:
        """Look pieces up among those of some time ago or align them, and remember the short ones."""
        found = {piece: self.earlier[piece] for piece in new if piece in self.earlier}
        new = [piece for piece in new if piece not in found]
        plain = [piece for piece in new if piece.strip() == piece]
        if plain:
            found.update(zip(plain, self.aligned(plain), strict=True))
        found.update((piece, self.aligned([piece])[0]) for piece in new if piece.strip() != piece)
        short = {piece: result for piece, result in found.items() if len(piece) <= REMEMBERED_LENGTH}
        added = sum(400 + 16 * len(piece) for piece in short)
        if self.size + added > REMEMBERED_BYTES // 2:
            self.earlier, self.known, self.size = self.known, {}, 0
        self.known.update(short)
        self.size += added
        return found

    def segments(self, text: str) -> Iterator[str]:
        start = 0
        while self.cuts and len(text) - start > SEGMENT and (cut := CUT.search(text, start + SEGMENT)):
            yield text[start : cut.start()]
            start = cut.end()
        yield text[start:]

    def align(self, text: str) -> tuple:
        """(n_a, n_b, n_groups, groups, distinct linked pairs, how often each is linked) of a text."""
        import numpy as np

        parts = []
        for segment in self.segments(text) if text else ():
            pieces = CUT.split(segment) if self.cuts else [segment]
            try:
                entries = [self.known[piece] for piece in pieces]
            except KeyError:
                known = self.known
                found = self.learn([*{piece: None for piece in pieces if piece not in known}])
                entries = [found[piece] if piece in found else known[piece] for piece in pieces]
            if None in entries:
                parts = []
                break
            groups, links, *counts = zip(*entries, strict=True)
            pairs, times = np.unique(np.frombuffer(b"".join(links), dtype="<i8"), return_counts=True)
            parts.append((*map(sum, counts), ";".join(groups), pairs, times))
        if not parts:
            return 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
        *counts, groups, pairs, times = zip(*parts, strict=True)
        if len(parts) == 1:
            return *map(sum, counts), groups[0], pairs[0], times[0]
        distinct, places = np.unique(np.concatenate(pairs), return_inverse=True)
        return *map(sum, counts), ";".join(groups), distinct, np.bincount(places, np.concatenate(times)).astype(np.int64)


@kept_by_worker
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner for each Python worker, kept while its tasks align texts."""
    return Aligner(byte_level, pieces)


def aligned_texts(texts: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Each row of ``texts`` (text, copies) aligned, with its block."""
    columns = "block long, text_key string, copies long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"
    types = [pa.int64(), pa.string(), *[pa.int64()] * 4, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    schema = pa.schema(list(zip([c.split()[0] for c in columns.split(", ")], types, strict=True)))

    def lists(arrays: list, kind: pa.DataType) -> pa.ListArray:
        import numpy as np

        ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays), kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, seen = aligner(byte_level, pieces), 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            *plain, pairs, times = map(list, zip(*rows, strict=True))
            arrays = [pa.array(values, kind) for values, kind in zip(plain, types, strict=False)]
            return pa.RecordBatch.from_arrays([*arrays, lists(pairs, pa.int64()), lists(times, pa.int32())], schema=schema)

        for batch in batches:
            rows, held = [], 0
            for part, key, copies, text in zip(*(batch.column(c) for c in ("part", "text_key", "copies", "text")), strict=True):
                row = work.align(text.as_py())
                rows.append((part.as_py() * PAIR + seen // BLOCK_BYTES, key.as_py(), copies.as_py(), *row))
                seen += len(text.as_buffer() or b"")
                held += len(row[3])
                if held > SENT_AT_ONCE:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

    rows = texts.select(F.spark_partition_id().cast("long").alias("part"), F.sha2(F.col("text").cast("binary"), 256).alias("text_key"), "copies", "text")
    return rows.mapInArrow(frees_memory(run, keeps=aligner), columns)


def pair_counts(block_pairs: DataFrame) -> DataFrame:
    """(pair, docs, best): the documents that hold a pair, and whether no other pair of its A id has more."""
    counts = block_pairs.groupBy("pair").agg(F.sum("docs").alias("docs"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    return counts.select("pair", "docs", (F.col("docs") == F.max("docs").over(same_a)).alias("best"))


def add_counts(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum up the counts of each text's links; both tables belong to one block."""
    import numpy as np

    counts = counts.sort_by("pair")
    known, docs, best = (counts[c].to_numpy() for c in ("pair", "docs", "best"))
    pairs, times = texts["pairs"].combine_chunks(), texts["times"].combine_chunks()
    ends = np.cumsum([0, *pairs.value_lengths().to_pylist()])
    place = np.searchsorted(known, pairs.flatten().to_numpy())
    weights = times.flatten().to_numpy().astype(np.int64)
    result = texts.drop_columns(["block", "pairs", "times"])
    for name, values in (("n_links", weights), ("n_best", weights * best[place]), ("count_sum", weights * docs[place])):
        sums = np.concatenate([[0], np.cumsum(values)]).astype(np.int64)
        result = result.append_column(name, pa.array(sums[ends[1:]] - sums[ends[:-1]]))
    return result


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text", keep_groups: bool = False) -> DataFrame:
    """One row per document: (key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256).

    ``byte_level`` is a file of the ``tokenizers`` library and gives the A tokens, ``pieces`` a
    sentence-piece model and gives the B tokens. Both read a text with a space before it. Tokens
    that begin and end together form a group; tokens that share a byte are linked. A pair of ids
    counts once for each document that holds it linked. ``n_best`` tells how many links have the
    highest count of their A id, and ``count_sum`` adds the counts of all links. ``keep_groups``
    adds the groups themselves: ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those of which a tokenizer loses a byte, have no tokens: zeros and an
    empty text. Null and repeated keys are rows like any other. Other columns are ignored.
    """
    whole = F.coalesce(F.col(text), F.lit("")).alias("text")
    found = aligned_texts(documents.select(whole).groupBy("text").agg(F.count("*").alias("copies")), byte_level, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = found.withColumn("groups_sha256", digest)
    texts = stored(found if keep_groups else found.drop("groups"), "aligned-texts")

    block_pairs = texts.select("block", "copies", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.sum("copies").alias("docs"))
    block_pairs = stored(block_pairs, "linked-pairs")
    counts = block_pairs.select("block", "pair").join(pair_counts(block_pairs), "pair")
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name not in ("block", "pairs", "times")]
    measures = texts.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(add_counts, ", ".join([*kept, "n_links long", "n_best long", "count_sum long"]))
    measures = stored(measures, "aligned-measures")

    rows = stored(documents.select(F.col(key).alias("key"), F.sha2(whole.cast("binary"), 256).alias("text_key")), "text-keys")
    hot = F.col("copies") * MOST_HOT > rows.count()
    often = F.broadcast(measures.where(hot))
    joined = rows.join(often, "text_key").unionByName(rows.join(often.select("text_key"), "text_key", "left_anti").join(measures.where(~hot), "text_key"))
    return joined.select("key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", *(["groups"] if keep_groups else []))
