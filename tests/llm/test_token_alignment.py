"""Token alignment against whole texts encoded by the libraries, on small texts made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest

from fleetlens.llm import jobs, token_alignment
from fleetlens.llm.token_alignment import align_tokenizers
from fleetlens.llm.tokens import byte_signs, tokenizer_file

A, B = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
ODD = [None, "", " ", "\n", "a", " a", "a ", "a  b   c", "x\n y\t z \r\n", "<|endoftext|> <s> </s> <unk> <0x0A>", "a▁b", "é é 😀😀 漢字かな", " x   y\x85 z\x1c w \x00 v", "ﬁ Σας", "it's we'll ' s", "1 22 333,4"]


@pytest.fixture(scope="module")
def libraries():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    return a, b


def plain_alignment(text, libraries):
    """(A ids, B ids, groups, links) by comparing every byte of a text."""
    a, b = libraries
    if not text:
        return [], [], "", []
    byte_of = {chr(byte): byte for byte in range(256)} | {chr(sign): byte for byte, sign in byte_signs().items()}
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    tokens_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
    tokens_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if b"".join(tokens_a) != (" " + text).encode() or b"".join(tokens_b) != (" " + text).encode():
        return [], [], "", []
    owner_a = [n for n, token in enumerate(tokens_a) for _ in token]
    owner_b = [n for n, token in enumerate(tokens_b) for _ in token]
    links = sorted(set(zip(owner_a, owner_b, strict=True)))
    groups, at = [], 0
    for i in range(1, len(owner_a) + 1):
        if i == len(owner_a) or (owner_a[i] != owner_a[i - 1] and owner_b[i] != owner_b[i - 1]):
            parts = [[ids[n] for n in sorted(set(owner[at:i]))] for ids, owner in ((ids_a, owner_a), (ids_b, owner_b))]
            groups.append("|".join(",".join(map(str, part)) for part in parts))
            at = i
    return ids_a, ids_b, ";".join(groups), [(ids_a[i], ids_b[j]) for i, j in links]


def expected(texts, libraries):
    found = {t: plain_alignment(t, libraries) for t in set(texts)}
    counts = Counter(pair for t in texts for pair in set(found[t][3]))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    rows = []
    for t in texts:
        a, b, groups, links = found[t]
        n_best = sum(counts[x] == best[x[0]] for x in links)
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        rows.append((len(a), len(b), groups.count(";") + bool(groups), len(links), n_best, sum(counts[x] for x in links), digest, groups))
    return rows


def test_alignment_equals_brute_force(spark, libraries):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéßtionERS'.,1 ", k=rng.randint(1, 12))) for _ in range(150)]
    texts = [*ODD, *[" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(60)]]
    texts += texts[-5:] * 20 + ["", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, copies string")
    found = [tuple(r)[1:] for r in sorted(align_tokenizers(docs, A, B, keep_groups=True).collect())]
    assert found == expected(texts, libraries)
    assert align_tokenizers(docs.where("false"), A, B).count() == 0


def test_segments_and_a_full_memory_change_nothing(libraries, monkeypatch):
    monkeypatch.setattr(token_alignment, "SEGMENT", 50)
    monkeypatch.setattr(token_alignment, "REMEMBERED_BYTES", 20_000)
    aligner = token_alignment.Aligner(A, B)
    assert aligner.cuts
    rng = random.Random(2)
    for _ in range(30):
        text = " ".join("".join(rng.choices("abctionß \n.", k=rng.randint(1, 90))) for _ in range(40))
        a, b, groups, links = plain_alignment(text, libraries)
        n_a, n_b, _, found, pairs, times = aligner.align(text)
        assert (n_a, n_b, found) == (len(a), len(b), groups)
        assert dict(zip(pairs.tolist(), times.tolist(), strict=True)) == Counter(x * token_alignment.PAIR + y for x, y in links)


def test_null_and_repeated_keys(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b")], "doc_id long, text string")
    assert sorted(r.key or 0 for r in align_tokenizers(docs, A, B).collect()) == [0, 4, 4]


def test_alignment_of_documents(spark, small_dir, libraries):
    rows = jobs.table(spark, small_dir, "documents").orderBy("doc_id").collect()
    found = [tuple(r)[1:] for r in sorted(jobs.aligned_tokenizers(spark, small_dir).collect())]
    assert found == [r[:-1] for r in expected([r.text for r in rows], libraries)]
