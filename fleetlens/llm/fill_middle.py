"""Fill-in-the-middle transformation: texts cut in three, with the middle moved to the end.

A text consists of units, by default code points. ``regexp_count`` counts them. A pattern made for
each row then takes the prefix and the middle as counted groups and the suffix as the rest, all in
one match whose replacement is the finished training text. The counted groups are possessive: a
group that has its units never gives one back, so a match takes time in proportion to the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODE_POINT = "(?s:.)"
#: Units counted as one match, so that counting holds few strings for long texts too.
COUNTED_AT_ONCE = 1024


@dataclass(frozen=True)
class Marks:
    """Texts that stand in front of each part."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        marks = [self.prefix, self.suffix, self.middle]
        if len(set(marks)) < 3 or any(not m or first in m[1:] for m in marks for first in {other[:1] for other in marks}):
            raise ValueError("marks must differ, and no mark may begin inside another")

    def inside(self, text: Column) -> Column:
        return F.contains(text, F.lit(self.prefix)) | F.contains(text, F.lit(self.suffix)) | F.contains(text, F.lit(self.middle))


def quoted(text: str) -> str:
    """``text`` as a pattern for itself."""
    return "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text)


def replacement(*parts: str) -> str:
    """A replacement in which only ``$1`` to ``$3`` refer to groups."""
    return "".join(p if p in ("$1", "$2", "$3") else p.replace("\\", "\\\\").replace("$", "\\$") for p in parts)


def count_units(text: Column, unit: str = CODE_POINT) -> Column:
    """How many units a text has. Blocks of units are counted first, then those behind the last full block."""
    block = f"(?:{unit}){{{COUNTED_AT_ONCE}}}+"
    rest = F.regexp_replace(text, f"\\A(?:{block})*+", "")
    return (F.regexp_count(text, F.lit(block)) * COUNTED_AT_ONCE + F.regexp_count(rest, F.lit(unit))).cast("long")


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers from 0 to 2^32 - 1 that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    marks: Marks = Marks(),
    unit: str = CODE_POINT,
) -> DataFrame:
    """One row per document: (key, text, n, form, prefix_units, middle_units, output).

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``. Plain
    are the given percentage of texts, texts without a unit, and those that hold a mark, which nobody
    could take apart again. The cuts depend on the key and the seed, so equal keys with equal texts
    give equal rows, and a null key is cut like an empty one. A null text counts as empty. Units are
    matched from left to right and must cover the text. Other columns are ignored.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.col(key).alias("key"), whole.alias("text"), count_units(whole, unit).alias("n"), *(h.alias(f"h{i}") for i, h in enumerate(draws(F.col(key), seed), 1)))
    cuts = rows.withColumns({"one": F.col("h1") % (F.col("n") + 1), "other": F.col("h2") % (F.col("n") + 1)}).withColumns(
        {
            "form": F.when((F.col("n") == 0) | marks.inside(F.col("text")) | (F.col("h3") % 100 >= 100 - plain_percent), "plain")
            .when(F.col("h4") % 100 < suffix_first_percent, "spm")
            .otherwise("psm"),
            "prefix_units": F.least("one", "other"),
            "middle_units": F.abs(F.col("one") - F.col("other")),
        }
    )
    counted = [F.concat(F.lit(f"((?:{unit}){{"), F.col(units).cast("string"), F.lit("}+)")) for units in ("prefix_units", "middle_units")]
    pattern = F.concat(F.lit("\\A"), *counted, F.lit("((?s:.*+))"))
    order = F.when(F.col("form") == "psm", replacement(marks.prefix, "$1", marks.suffix, "$3", marks.middle, "$2")).otherwise(
        replacement(marks.suffix, "$3", marks.prefix, "$1", marks.middle, "$2")
    )
    cut = F.col("form") != "plain"
    return cuts.select(
        "key",
        "text",
        "n",
        "form",
        *(F.when(cut, F.col(units)).alias(units) for units in ("prefix_units", "middle_units")),
        F.when(cut, F.regexp_replace("text", pattern, order)).otherwise(F.col("text")).alias("output"),
    )


def restored_text(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    first, second, last = map(quoted, (marks.prefix, marks.suffix, marks.middle))
    part = "((?s:.*?))"
    return (
        F.when(form == "psm", F.regexp_replace(output, f"\\A{first}{part}{second}{part}{last}((?s:.*+))", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, f"\\A{second}{part}{first}{part}{last}((?s:.*+))", "$2$3$1"))
        .otherwise(output)
    )
