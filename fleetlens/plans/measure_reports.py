"""Reports made of measures alone: against the month before, in several breakdowns, and as rankings.

Each returns one row per measure and cell, so that a user can add measures without changing the
columns of a report.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numeric import pct_or_zero
from fleetlens.operators.joins import bounded
from fleetlens.plans.measures import (
    ENTERPRISE_GROUP,
    MEASURES,
    Star,
    column_exists,
    derived_measure,
    evaluate_measures,
    filtered_measure,
    ranked_members,
    value_of_nothing,
)

COMPARED = (
    "total_reservations", "no_shows", "unique_customers", "no_show_pct", "total_revenue", "avg_ticket",
    "avg_rental_days", "total_flights", "delay_pct", "total_passengers",
)
BREAKDOWNS = ("brand_group", "brand_name", "airline_name", "mes")
RANKED = (("customer_id", "total_revenue"), ("status", "total_revenue"), ("origin", "delay_pct"))


def _one_row_each(df: DataFrame, keys: list[str | Column], rows: dict[str, dict[str, Column]]) -> DataFrame:
    """A row of ``df`` for each measure, with the given columns."""
    listed = F.array(*[F.struct(F.lit(name).alias("measure"), *[c.alias(n) for n, c in cols.items()]) for name, cols in rows.items()])
    return df.select(*keys, F.inline(listed))


def versus_previous_month(star: Star, names: tuple[str, ...] = COMPARED) -> DataFrame:
    """Per measure and calendar month: its value, that of the month before and the relative change."""
    before = {n: replace(MEASURES[n], name=f"{n}_before", kind="previous") for n in names}
    found = evaluate_measures(star, [*names, *before.values()], by=("mes",))
    months = star.days.select("mes").distinct().join(bounded(found), "mes", "left")
    rows = {
        n: {
            "value": F.coalesce(F.col(n), value_of_nothing(MEASURES[n])).cast("double"),
            "previous": F.coalesce(F.col(m.name), value_of_nothing(m)).cast("double"),
        }
        for n, m in before.items()
    }
    change = (F.coalesce("value", F.lit(0.0)) - F.col("previous")) / F.nullif("previous", F.lit(0.0))
    return _one_row_each(months, ["mes"], rows).select("measure", "mes", "value", "previous", F.coalesce(change, F.lit(0.0)).alias("change"))


def composed_measures(group: str = ENTERPRISE_GROUP) -> tuple[str, ...]:
    """Measures of a brand group and of delayed flights, built from the dashboard's own."""
    filtered_measure("group_revenue", "total_revenue", "brand_group", group)
    derived_measure("revenue_vs_group", ["total_revenue", "group_revenue"], pct_or_zero)
    filtered_measure("group_no_show_pct", "no_show_pct", "brand_group", group)
    derived_measure("loss_pct", ["no_show_loss", "total_revenue"], pct_or_zero)
    filtered_measure("group_loss_pct", "loss_pct", "brand_group", group)
    filtered_measure("delayed_passengers", "total_passengers", "flight_status", "delayed")
    derived_measure("delayed_passengers_pct", ["delayed_passengers", "total_passengers"], pct_or_zero)
    return "revenue_vs_group", "group_no_show_pct", "group_loss_pct", "delayed_passengers_pct"


def in_breakdowns(star: Star, names: tuple[str, ...], breakdowns: tuple[str, ...] = BREAKDOWNS) -> DataFrame:
    """Per breakdown, member and measure the value; each breakdown holds the measures of the facts that have its column."""
    parts = []
    for column in breakdowns:
        for fact in ("bookings", "flights"):
            chosen = [n for n in names if MEASURES[n].fact == fact]
            if chosen and column_exists(column, fact):
                found = evaluate_measures(star, chosen, by=(column,))
                keys = [F.lit(column).alias("breakdown"), F.col(column).cast("string").alias("member")]
                parts.append(_one_row_each(found, keys, {n: {"value": F.col(n).cast("double")} for n in chosen}))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def ranked_by_measure(star: Star, pairs: tuple[tuple[str, str], ...] = RANKED) -> DataFrame:
    """Per pair of column and measure, every member of the column with its value and rank, the largest first."""
    whole = None
    for column, name in pairs:
        ranked = ranked_members(star, replace(MEASURES[name], kind="rank", rank_column=column), [], {})
        part = ranked.select(
            F.lit(column).alias("ranked_column"), F.lit(name).alias("measure"), F.col(column).cast("string").alias("member"),
            F.col("value").cast("double").alias("value"), "ranking",
        )
        whole = part if whole is None else whole.unionByName(part)
    return whole
