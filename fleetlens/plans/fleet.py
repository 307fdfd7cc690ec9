"""How many vehicles are out and how many there are: daily utilization and the fleet a season needs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.dates import day_start
from fleetlens.functions.numeric import share
from fleetlens.operators.calendar import HIGH_SEASON_MONTHS
from fleetlens.operators.joins import bounded, broadcast_if_small
from fleetlens.operators.timeline import running_totals
from fleetlens.plans.operations import fleet_on_rent_daily

FIRST_DATE = dt.date(2025, 1, 1)
LAST_DATE = dt.date(2026, 6, 30)
COVERAGE = 95


def season_of(date: str) -> Column:
    return F.when(F.month(date).isin(*HIGH_SEASON_MONTHS), F.lit("High")).otherwise(F.lit("Low"))


def category_days(categories: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every date of the range for every category."""
    return categories.select("category_id", "category_name", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))


def fleet_by_day(inventory: DataFrame, days: DataFrame) -> DataFrame:
    """(category_id, date, fleet) for the given days: vehicles of all lots, each by its latest row until then.

    A lot's rows become changes of its count on their first days, so a category's fleet is the sum
    of all changes so far, and no day looks at the lots themselves.
    """
    lot = Window.partitionBy("lot_id", "category_id").orderBy("valid_from")
    counts = inventory.dropDuplicates(["lot_id", "category_id", "valid_from"])
    changes = counts.select("category_id", F.col("valid_from").alias("date"), (F.col("vehicles") - F.lag("vehicles", 1, 0).over(lot)).alias("change"))
    daily = changes.groupBy("category_id", "date").agg(F.sum("change").alias("change"))
    asked = days.select("category_id", "date").withColumn("asked", F.lit(True))
    so_far = Window.partitionBy("category_id").orderBy("date")
    known = daily.join(asked, ["category_id", "date"], "full").withColumn("fleet", F.coalesce(F.sum("change").over(so_far), F.lit(0)))
    return known.where("asked").select("category_id", "date", F.col("fleet").cast("long"))


def fleet_utilization_daily(
    bookings: DataFrame, categories: DataFrame, inventory: DataFrame, first: dt.date = FIRST_DATE, last: dt.date = LAST_DATE
) -> DataFrame:
    """Vehicles on rent, vehicles owned and their quotient, for every day and category."""
    days = category_days(categories, first, last)
    on_rent = fleet_on_rent_daily(bookings, categories).select("category_id", "date", "on_rent")
    return (
        days.join(bounded(on_rent), ["category_id", "date"], "left")
        .join(bounded(fleet_by_day(inventory, days)), ["category_id", "date"])
        .withColumn("on_rent", F.coalesce("on_rent", F.lit(0).cast("long")))
        .select("date", "category_id", "category_name", season_of("date").alias("season"), "on_rent", "fleet", share("on_rent", "fleet").alias("utilization"))
    )


def daily_peaks(bookings: DataFrame, days: DataFrame) -> DataFrame:
    """(category_id, date, peak): the most vehicles out at one moment of each given day.

    A vehicle that comes back at the minute another leaves can serve both. Pickups and returns are
    swept in order of time; midnight is a moment of every day, so vehicles out overnight count.
    """
    live = bookings.where(F.col("status").isin("activa", "completada") & (F.col("return_datetime") > F.col("pickup_datetime")))
    moves = live.select(
        "category_id", F.inline(F.array(*[F.struct(F.col(c).alias("time"), F.lit(n).alias("out")) for c, n in (("pickup_datetime", 1), ("return_datetime", -1))]))
    )
    midnights = days.select("category_id", day_start("date").alias("time"), F.lit(0).alias("out"))
    out = running_totals(moves.unionByName(midnights), ["category_id"], "time", ["out"])
    peaks = out.groupBy("category_id", F.col("day").alias("date")).agg(F.max("out").alias("peak"))
    return days.select("category_id", "date").join(bounded(peaks), ["category_id", "date"])


def season_fleet_plan(
    bookings: DataFrame, categories: DataFrame, inventory: DataFrame, first: dt.date = FIRST_DATE, last: dt.date = LAST_DATE, coverage: float = COVERAGE
) -> DataFrame:
    """Per category and season the vehicles that suffice on ``coverage`` percent of days, next to the fleet on the last day."""
    days = category_days(categories, first, last)
    season = Window.partitionBy("category_id", "season")
    peaks = daily_peaks(bookings, days).withColumn("season", season_of("date"))
    # Days on which so many vehicles suffice, in percent of the season.
    served = F.count("*").over(season.orderBy("peak")) * 100 >= F.count("*").over(season) * F.lit(coverage)
    needs = (
        peaks.withColumn("served", served)
        .groupBy("category_id", "season")
        .agg(F.min(F.when(F.col("served"), F.col("peak"))).alias("needed"), F.max("peak").alias("max_peak"))
    )
    fleet = fleet_by_day(inventory, days.where(F.col("date") == F.lit(last))).drop("date")
    names = broadcast_if_small(categories.select("category_id", "category_name"))
    return (
        needs.join(names, "category_id")
        .join(bounded(fleet), "category_id")
        .select("category_id", "category_name", "season", "needed", "max_peak", "fleet", (F.col("needed") - F.col("fleet")).alias("shortage"))
    )
