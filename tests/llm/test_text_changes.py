"""Personal data and fill-in-the-middle against plain versions, on small texts made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import jobs
from fleetlens.llm.fill_middle import Marks, fill_in_middle, restored_text
from fleetlens.llm.personal_data import personal_data, spans_of

# Made-up personal data and strings that only look like it.
PIECES = [
    "ann.b@mail.example.com", "a@b.c_x@d.e", "x@y", "@", "a@b@c.d.e", "10.0.0.255", "1.2.3.4.5.6.7.8.9", "256.1.1.1", "007.0.0.1",
    "4111 1111 1111 1111", "4111-1111-1111-1112", "378282246310005", "+49 (30) 1234-5678", "+1+1 202 555 0101", "+12", "12 34", "5",
    "é", "😀", "word", " ", "\n", "-", ".", "_",
]
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            checks = [int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(number))]
            right = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(number) <= 19 and sum(checks) % 10 == 0,
                "phone": 9 <= len(number) <= 15,
            }
            if right[kind]:
                found.append((m.start(), rank, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_spans_equal_those_of_plain_patterns():
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 9)))
        assert [(s["kind"], s["start"], s["end"]) for s in spans_of(text) if s["kind"] in BASE] == plain_spans(text), text


def test_checksum_and_context_decide_on_other_kinds():
    assert [s["kind"] for s in spans_of("IBAN GB29 NWBK 6016 1331 9268 19, not GB28 NWBK 6016 1331 9268 19")] == ["iban"]
    token = "0b1c2d3e4f5a69788796a5b4c3d2e1f0"  # made up
    assert [s["kind"] for s in spans_of(f"token = {token}")] == ["secret"]
    assert spans_of(f"commit {token}") == []
    assert [s["kind"] for s in spans_of("call (202) 555-0101")] == ["local_phone"]
    assert spans_of("order 202-555-0101") == []
    assert [s["kind"] for s in spans_of("call +1 (202) 555-0101")] == ["phone"]


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "+1", "a@", "ab.", "A1", "(", "f"])
def test_time_grows_with_the_length_alone(unit):
    assert len(spans_of(unit * 300_000)) <= 300_000


def test_personal_data_of_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "😀 a@b.cd", "x"), (3, "a@b.cd", "x"), (3, "a@b.cd", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted((r.key or 0, [(s.kind, s.start, s.end) for s in r.spans]) for r in personal_data(docs).collect())
    assert found == [(0, [("email", 2, 8)]), (1, []), (2, []), (3, [("email", 0, 6)]), (3, [("email", 0, 6)])]
    assert personal_data(docs.where("false")).count() == 0


def plain_cut(doc_id, text):
    """(n, form, prefix length, middle length, output) of one text."""
    text, n = text or "", len(text or "")
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    first, middle, last = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{last}<P>{first}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{first}<S>{last}<M>{middle}"


def test_fill_in_middle_equals_slicing(spark):
    rng = random.Random(7)
    odd = [None, "", "a", "\n", "😀", "<P>", "x <M> y", "<<P", "$1 \\ $", "é́\r\n ", "😀é" * 3000]
    rows = [(i, rng.choice(odd) if i % 3 == 0 else "".join(rng.choices("ab <>PSM$\\\n😀ß", k=rng.randint(1, 2500)))) for i in range(300)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, output string")
    made = fill_in_middle(docs).withColumn("again", restored_text(F.col("output"), F.col("form"))).collect()
    assert {r.key: (r.n, r.form, r.prefix_units, r.middle_units, r.output) for r in made} == {i: plain_cut(i, t) for i, t in rows}
    assert all(r.again == r.text for r in made)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.where("false")).count() == 0


def test_fill_in_middle_by_words_and_with_other_marks(spark):
    docs = spark.createDataFrame([(i, f"{i} one two  three $1 ") for i in range(60)] + [(None, "a b ")], "doc_id long, text string")
    marks = Marks("[PRE]", "[SUF]", "[MID]")
    made = fill_in_middle(docs, marks=marks, unit=r"\S+\s*", plain_percent=0).withColumn("again", restored_text(F.col("output"), F.col("form"), marks)).collect()
    assert all(r.again == r.text and r.n == len(r.text.split()) and r.form != "plain" for r in made)
    with pytest.raises(ValueError):
        Marks("<P>", "<P>", "<M>")


def test_very_long_text_is_cut(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("long é "), 1_500_000).alias("text"))
    row = fill_in_middle(docs, plain_percent=0).select("n", (restored_text(F.col("output"), F.col("form")) == F.col("text")).alias("same")).first()
    assert row.n == 10_500_000 and row.same


def test_reports_over_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in jobs.table(spark, small_dir, "documents").select("doc_id", "text").collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    cut = jobs.fill_in_middle_documents(spark, small_dir).collect()
    assert len(cut) == len(texts)
    for r in cut:
        n, form, first, middle, output = plain_cut(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, n, form, first, middle, digest(output), digest(texts[r.doc_id] or ""))
    found = jobs.personal_data_report(spark, small_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        base = plain_spans(texts[r.doc_id] or "")
        assert r.base_sha256 == digest(",".join(f"{k}:{a}:{b}" for k, a, b in base))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in base) for kind in BASE]
