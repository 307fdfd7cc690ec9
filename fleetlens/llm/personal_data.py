"""Personal data in texts: patterns propose spans, checksums confirm them, context moves their score.

Four kinds are reported whatever stands around them: email addresses, IP addresses, payment cards
and international phone numbers. Others look like ordinary text or numbers, so their score decides:
it starts from how telling the pattern is, rises when a checksum holds and when a word that goes
with the kind stands close by, and falls next to words that speak against it.

Every pattern takes runs of characters whole and never gives any back, so the time a text takes
grows with its length alone, whatever it consists of.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import frees_memory

#: Characters on either side of a span in which context words count.
CONTEXT = 40
LEAST_SCORE = 0.5
SPANS = "array<struct<kind:string,start:long,end:long,score:double>>"


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether the last digit is the check digit of those before it, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(doubled) + sum(map(int, number[-1::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number leaves remainder 1, its first four characters read last."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def is_card(span: str) -> bool:
    number = digits(span)
    return 12 <= len(number) <= 19 and luhn(number)


def is_address(span: str) -> bool:
    return all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in span.split("."))


def is_account(span: str) -> bool:
    account = span.replace(" ", "")
    return 15 <= len(account) <= 34 and mod_97(account)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` proposes spans; where it has groups, the span is that of the first one, and matches
    without it are passed over. ``trigger`` is a text without which the pattern can't match.
    """

    name: str
    pattern: re.Pattern
    confirmed: Callable[[str], bool]
    score: float = 1.0
    trigger: str = ""
    speaks_for: re.Pattern | None = None
    speaks_against: re.Pattern | None = None


def words(*stems: str) -> re.Pattern:
    return re.compile(rf"\b(?:{'|'.join(stems)})", re.IGNORECASE)


REPORTED_ALWAYS = (
    # A run of characters that may stand before the sign is taken whole, with or without the rest.
    Kind("email", re.compile(r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++"), lambda span: True, trigger="@"),
    # Starts at digits that have no digit before them.
    Kind("ip", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), is_address, 0.9, trigger=".", speaks_against=words("version", "release", "section", "chapter")),
    Kind("card", re.compile(r"[0-9]++(?:[ -][0-9]++)*+"), is_card, 0.6, speaks_for=words("card", "visa", "mastercard", "credit", "debit", "payment"), speaks_against=words("isbn", "order", "serial", "tracking")),
    Kind("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda span: 9 <= len(digits(span)) <= 15, trigger="+"),
)
REPORTED_BY_SCORE = (
    Kind("iban", re.compile(r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b"), is_account, 0.8),
    Kind(
        "secret",
        re.compile(r"\b[0-9a-f]{32,128}+\b"),
        lambda span: len(set(span)) > 8,
        0.3,
        speaks_for=words("token", "secret", "password", "passwd", "api.?key", "private.?key", "bearer"),
        speaks_against=words("commit", "sha-?1", "sha-?256", "md5", "checksum", "digest"),
    ),
    Kind(
        "local_phone",
        re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w.-])"),
        lambda span: True,
        0.3,
        speaks_for=words("phone", "call", "tel", "mobile", "fax", "whatsapp"),
        speaks_against=words("order", "invoice", "item", "ref"),
    ),
    Kind(
        "social_security",
        re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        lambda span: span[:3] not in ("000", "666") and span[0] != "9" and span[4:6] != "00" and span[7:] != "0000",
        0.3,
        speaks_for=words("ssn", "social security", "tax"),
        speaks_against=words("order", "invoice", "item", "part"),
    ),
)


def scored(kind: Kind, text: str, start: int, end: int) -> float:
    """The kind's own score, moved by words close by."""
    around = text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]
    score = kind.score
    if kind.speaks_for and kind.speaks_for.search(around):
        score += 0.4
    if kind.speaks_against and kind.speaks_against.search(around):
        score -= 0.3
    return round(min(1.0, max(0.0, score)), 2)


def spans_of(text: str) -> list[dict]:
    """All spans of a text by start, then by kind in the order of the lists above.

    A span that needs a good score is passed over where it lies within one of an earlier kind.
    """
    found = []
    for rank, kind in enumerate(REPORTED_ALWAYS + REPORTED_BY_SCORE):
        if kind.trigger not in text:
            continue
        group, always = min(1, kind.pattern.groups), rank < len(REPORTED_ALWAYS)
        for match in kind.pattern.finditer(text):
            start, end = match.span(group)
            if start < 0 or not kind.confirmed(match[group]):
                continue
            score = scored(kind, text, start, end)
            if always or (score >= LEAST_SCORE and not any(r < rank and s["start"] < end and start < s["end"] for _, r, s in found)):
                found.append((start, rank, {"kind": kind.name, "start": start, "end": end, "score": score}))
    return [span for _, _, span in sorted(found, key=lambda f: f[:2])]


def personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (key, spans), each span as (kind, start, end, score).

    Places count code points from 0, and ``end`` lies behind the last one. Spans of one kind never
    overlap; those of different kinds may. Null and empty texts have no spans, and null or repeated
    keys are rows like any other. Other columns are ignored.
    """
    schema = pa.schema([("key", pa.int64()), ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [spans_of(value.as_py() or "") for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(spans, schema.field("spans").type)], schema=schema)

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(frees_memory(find), f"key long, spans {SPANS}")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
