"""The date dimension, built on the cluster from a date range.

One row per day: calendar parts, English month and day names, Monday-based
weekday (Monday 0 .. Sunday 6), ISO week and a two-valued season. Its size is
the number of days in the range, independent of fact volume, so joins to it
broadcast safely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default calendar: the data's pickup span plus a month of padding.
DEFAULT_FIRST_DATE = dt.date(2025, 1, 1)
DEFAULT_LAST_DATE = dt.date(2026, 7, 30)

# Months that count as high season.
HIGH_SEASON_MONTHS = (1, 7, 8, 12)


def date_spine(spark: SparkSession, first: dt.date, last: dt.date, name: str = "date") -> DataFrame:
    """Every date from ``first`` through ``last`` inclusive, one row each."""
    days = (last - first).days + 1
    return spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))


def build_calendar(
    spark: SparkSession,
    first: dt.date = DEFAULT_FIRST_DATE,
    last: dt.date = DEFAULT_LAST_DATE,
    high_season_months=HIGH_SEASON_MONTHS,
) -> DataFrame:
    """Dense 12-column date dimension from ``first`` to ``last`` inclusive."""
    d = F.col("date")
    return date_spine(spark, first, last).select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.date_format(d, "MMMM").alias("month_full"),
        F.dayofmonth(d).alias("day"),
        F.weekday(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_of_year"),
        F.when(F.month(d).isin(*high_season_months), F.lit("High")).otherwise(F.lit("Low")).alias("season"),
    )
