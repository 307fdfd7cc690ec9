"""Row validation that splits a feed into valid rows and a quarantine with reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def violation_reasons(required: list[str], domains: dict[str, tuple] | None = None,
                      ranges: dict[str, tuple[int, int]] | None = None) -> Column:
    """An array of the rules a row breaks: ``null:<col>``, ``domain:<col>``, ``range:<col>``."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in required]
    for c, allowed in (domains or {}).items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.lit(f"domain:{c}")))
    for c, (lo, hi) in (ranges or {}).items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).between(lo, hi), F.lit(f"range:{c}")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def split_valid(df: DataFrame, reasons: Column) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with a ``reason`` text column listing the broken rules)."""
    tagged = df.withColumn("_reasons", reasons)
    valid = tagged.filter(F.size("_reasons") == 0).drop("_reasons")
    invalid = tagged.filter(F.size("_reasons") > 0).withColumn(
        "reason", F.array_join("_reasons", ";")
    ).drop("_reasons")
    return valid, invalid
