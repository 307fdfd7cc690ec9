"""Document operators against brute force, on small texts made up for the tests."""

import hashlib
import json
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from fleetlens.llm import bagminhash, repeats
from fleetlens.llm.bagminhash import near_documents
from fleetlens.llm.decontaminate import benchmark_leaks
from fleetlens.llm.loser_tree import common_prefix, merge_runs
from fleetlens.llm.packing import pack_documents, plan_packs
from fleetlens.llm.quality import document_statistics, fit_quality, score_quality
from fleetlens.llm.repeats import without_repeats
from fleetlens.llm.shards import balanced_shards
from fleetlens.llm.storage import frees_memory
from fleetlens.llm.token_files import read_documents, sequence_at, write_token_files
from fleetlens.llm.tokens import WordEncoder, default_tokenizer, tokenizer_file, word_encoder
from pyspark.sql import functions as F

ODD = [None, "", " \n ", "a", "é" * 70, "so so " * 900, "Don't STOP'S it's <|endoftext|> Σας 12,5% 😀 ok..", "tab\tcr\r\nend"]


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, edited copies, shared passages and odd texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgäß", k=rng.randint(2, 8))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(5, 300))) for _ in range(40)]
    edited = [t.replace(t.split()[len(t.split()) // 2], "changed", 1) for t in prose[:15]]
    passage = " ".join(rng.choices(words, k=40))
    shared = [f"{t} {passage} {t[::-1]}" for t in prose[20:28]]
    return [*prose, *prose[10:16], *edited, *shared, *ODD]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, shard int").repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def shingles(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    shared = sum((a & b).values())
    return shared / max(1, a.total() + b.total() - shared)


def test_near_documents(documents, texts, none):
    bags, group = [shingles(t) for t in texts], list(range(len(texts)))
    for j in range(len(texts)):
        for i in range(j):
            if bags[i] and similarity(bags[i], bags[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.group_id, r.kept) for r in near_documents(documents).collect()}
    assert found == {i: (g, i == g) for i, g in enumerate(group)}
    assert near_documents(none).count() == 0


def test_without_repeats(documents, texts, none):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        body = (text or "").encode()
        covered = np.zeros(len(body) + 1, dtype=bool)
        for p in range(len(body) - 99):
            if body[p : p + 100] in seen:
                covered[p : p + 100] = True
            seen.add(body[p : p + 100])
        kept = bytes(b for b, c in zip(body, covered, strict=False) if not c)
        expected[i] = len(body), int(covered.sum()), int((np.diff(covered.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()
    for chunk_bytes in (5_000, 1 << 24):
        rows = without_repeats(documents, chunk_bytes=chunk_bytes).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == expected
    assert without_repeats(none).count() == 0


def test_a_common_line_is_spread_over_tasks(spark, tmp_path):
    rng = random.Random(5)
    line = "Permission is granted to use and copy this text for any purpose, as is."
    around = ["".join(rng.choices("abcdefgh ", k=200)) for _ in range(3_000)]
    # Made-up documents: every other one has 30 more bytes in common behind the line.
    texts = [f"{a[:100]}{line}{'and with no warranty of a kind' * (i % 2)}{a[100:]}" for i, a in enumerate(around)]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string").repartition(4)
    folder, parts = str(tmp_path / "chunks"), 20
    chunks = repeats.write_chunks(docs, folder, 200_000)
    runs = repeats.sorted_runs(chunks, repeats.repeated_grams(chunks, folder, 100, parts), folder, 100, parts, 4)
    received = Counter()
    for row in runs.collect():
        received[row.part] += len(row.keys)
    assert max(received.values()) < 2 * sum(received.values()) / parts

    seen, removed = set(), {}
    for i, text in enumerate(texts):
        covered = set()
        for p in range(len(text) - 99):
            if text[p : p + 100] in seen:
                covered.update(range(p, p + 100))
            seen.add(text[p : p + 100])
        removed[i] = len(covered)
    found = without_repeats(docs.withColumnRenamed("key", "doc_id"), chunk_bytes=200_000)
    assert {r.doc_id: r.n_removed for r in found.collect()} == removed
    assert sum(removed.values()) > 100_000


def test_merge_runs_keeps_order_and_prefixes():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 40))) for _ in range(5)]
    coded = [iter([(common_prefix(a, b), b, None) for a, b in zip([b"", *run], run, strict=False)]) for run in runs]
    merged = list(merge_runs(coded))
    texts = [m[1] for m in merged]
    assert texts == sorted(t for run in runs for t in run)
    assert [m[0] for m in merged[1:]] == [common_prefix(a, b) for a, b in zip(texts, texts[1:], strict=False)]


def test_benchmark_leaks(spark, texts, none):
    items = [texts[0], texts[1], "too short", None, " ".join(texts[2].split()[:60])]
    long = " ".join(texts[3].split() * 3)
    edge = " ".join(["other", *items[1].split()[1:]])
    docs = [(0, f"{long} {items[0].replace(" ", " - ")}! {long}"), (1, f"{long} {edge}"), (2, long), (3, None), (4, "too short"), (5, items[4]), (5, items[4])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): round(r.similarity, 6) for r in benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    edited = round(similarity(shingles(items[1]), shingles(edge)), 6)
    assert found == {(0, 0): 1.0, (5, 4): 1.0} | ({(1, 1): edited} if edited >= 0.8 else {})
    assert benchmark_leaks(none, benchmark).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_ids_of_the_whole_text(texts, name):
    encoder = WordEncoder(tokenizer_file(name), end_id=2, remembered=5000)
    assert encoder.by_words == name.startswith("word")
    for text in [*texts, "line without spaces " + "字" * 5000]:
        ids = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert encoder.encode(text) == np.array(ids, dtype="<u4").tobytes()
    assert all(len(word) <= 64 for word in encoder.known)


def test_full_word_table_keeps_the_words_met_first():
    encoder = WordEncoder(default_tokenizer(), end_id=2, remembered=100_000)
    for text in ("often met", " ".join(f"word{i}" for i in range(5000)), "another"):
        encoder.encode(text)
    assert {"often", "met", "another"} <= encoder.known.keys()
    assert len(encoder.known) < 250


def test_token_files_hold_every_document(spark, documents, texts, none, tmp_path):
    encoder, start, expected = WordEncoder(default_tokenizer(), end_id=2), 0, []
    for i, text in enumerate(texts):
        ids = encoder.encode(text)
        expected.append((i, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    folder = str(tmp_path / "tokens")
    shards = write_token_files(documents, folder, default_tokenizer(), length=64, shard_bytes=9_000)
    assert shards.count() > 1
    assert sorted(tuple(r) for r in read_documents(shards, folder).collect()) == expected
    first = shards.orderBy("shard").first()
    ids, mask = sequence_at(f"{folder}/{first.sequences}", 1, length=64)
    assert len(ids) == len(mask) == 64
    assert write_token_files(none, folder, default_tokenizer()).count() == 0


def test_token_files_keep_large_ids(documents, texts, tmp_path):
    # A made-up tokenizer: the usual one with all ids raised beyond 16 bits.
    raised = json.loads(Path(default_tokenizer()).read_text())
    raised["model"]["vocab"] = {token: i + 70_000 for token, i in raised["model"]["vocab"].items()}
    for token in raised["added_tokens"]:
        token["id"] += 70_000
    path = tmp_path / "raised.json"
    path.write_text(json.dumps(raised))
    encoder, folder = WordEncoder(str(path), end_id=70_002), str(tmp_path / "tokens")
    shards = write_token_files(documents, folder, str(path), length=64, end_id=70_002)
    assert {r.key: r.ids_crc32 for r in read_documents(shards, folder).collect()} == {i: zlib.crc32(encoder.encode(t)) for i, t in enumerate(texts)}


def test_packing_places_every_id_once(documents, texts, none):
    rows = pack_documents(documents, default_tokenizer(), capacity=256).collect()
    encoder, sequences = WordEncoder(default_tokenizer(), end_id=2), {}
    for r in rows:
        ids = encoder.encode(texts[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)])
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(len(encoder.encode(t)) // 4 for t in texts)
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert pack_documents(none, default_tokenizer()).count() == 0


def test_plan_packs_wastes_little():
    rng = random.Random(2)
    lengths = Counter(min(4096, int(rng.lognormvariate(6, 1)) + 1) for _ in range(50_000))
    packs = plan_packs(lengths, 4096)
    placed = Counter()
    for count, pack in packs:
        placed.update({n: count * k for n, k in Counter(pack).items()})
    assert placed == lengths
    assert sum(n * c for n, c in lengths.items()) > 0.98 * 4096 * sum(count for count, _ in packs)


def test_shards_are_contiguous_and_balanced(documents, none):
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 16
    rows = sorted(balanced_shards(documents, F.col("doc_id"), size, 7).collect())
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 7) <= largest
    assert balanced_shards(none, F.col("doc_id"), size, 7).count() == 0


def test_quality_of_held_out_texts(spark, texts):
    rng = random.Random(4)
    good = [" ".join(rng.choices(["plain", "words", "make", "prose", "here."], k=rng.randint(5, 80))) for _ in range(300)]
    bad = [t.upper().replace(" ", "!! ") for t in good]
    documents = spark.createDataFrame(list(enumerate([*good, *bad, *ODD])), "doc_id long, text string")
    statistics = document_statistics(documents)
    known = statistics.where("key % 3 > 0 and key < 600").withColumn("label", (F.col("key") < 300).cast("int"))
    scores = {r.key: r.score for r in score_quality(statistics, fit_quality(known)).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 600 + len(ODD)
    assert np.mean([(scores[i] >= 0.5) == (i < 300) for i in range(0, 600, 3)]) > 0.98
    unlearnt = score_quality(statistics, fit_quality(known.where("false")))
    assert unlearnt.where("score between 0.49 and 0.51").count() == len(scores)


def test_a_large_group_of_near_texts_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(bagminhash, "BLOCK_ROWS", 16)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(150):  # all alike, but each pair only just similar or just not
        words = list(base)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bags, groups = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if groups[i] != groups[j] and similarity(bags[i], bags[j]) >= 0.8:
                low, high = sorted((groups[i], groups[j]))
                groups = [low if g == high else g for g in groups]
    assert len(set(groups)) > 1
    assert {r.doc_id: r.group_id for r in near_documents(docs).collect()} == dict(enumerate(groups))


def test_other_work_drops_the_word_table_of_a_worker():
    tokenizer = default_tokenizer()
    encoder = word_encoder(tokenizer, 2)
    list(frees_memory(lambda batches: batches, keeps=word_encoder)(iter([])))
    assert word_encoder(tokenizer, 2) is encoder
    list(frees_memory(lambda batches: batches)(iter([])))
    assert word_encoder.cache_info().currsize == 0
