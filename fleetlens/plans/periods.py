"""Time-intelligence and target measures: month-to-date, previous month, per-day rates,
rankings against all members, KPI labels and the monthly target scorecard.

Facts are always reduced first (per day, per month, per member) with partial
aggregation; the calendar logic then runs on those reduced rows, whose count
is bounded by the calendar span or a lookup table, not by fact volume. A
previous calendar month is found with a range frame over a month index, so a
missing month yields null rather than the month before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.dates import month_label
from fleetlens.functions.numeric import cents, decimal_ratio, pct, pct_or_zero, safe_divide
from fleetlens.operators.calendar import DEFAULT_FIRST_DATE, DEFAULT_LAST_DATE, build_calendar, date_spine
from fleetlens.operators.joins import bounded, broadcast_if_small

NO_SHOW = "no_show"

# The dashboard's card thresholds.
NO_SHOW_TARGET = 10.0
AVG_TICKET_TARGET = 50.0
DAILY_BOOKINGS_TARGET = 40.0
RENTAL_DURATION_TARGET = 2.5
FLIGHT_DELAY_TARGET = 20.0

# Default brand groups compared side by side.
GROUP_A = "Meridia Holdings"
GROUP_B = "Grupo Tálamo"


def _month_index(month_start_col: Column) -> Column:
    return F.year(month_start_col) * 12 + F.month(month_start_col)


def _previous_month_value(value: str, *partition: str) -> Column:
    """``value`` of the row exactly one calendar month earlier (same partition), else null."""
    w = Window.partitionBy(*partition).orderBy(F.col("_midx")).rangeBetween(-1, -1)
    return F.max(F.col(value)).over(w)


def _daily(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy(F.to_date("pickup_datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("amount"),
    )


def avg_daily_revenue_by_month(bookings: DataFrame) -> DataFrame:
    """Revenue over distinct pickup timestamps per month (the dashboard's literal measure)."""
    agg = bookings.groupBy(month_label("pickup_datetime").alias("mes")).agg(
        F.sum("total_amount").alias("revenue"),
        F.count_distinct("pickup_datetime").alias("slots"),
    )
    return agg.select(
        "mes", "revenue", "slots",
        F.coalesce(F.try_divide(F.col("revenue").cast("double"), F.col("slots").cast("double")), F.lit(0.0))
        .alias("avg_daily_revenue"),
    )


def month_to_date_daily(
    spark: SparkSession,
    bookings: DataFrame,
    first: dt.date = DEFAULT_FIRST_DATE,
    last: dt.date = DEFAULT_LAST_DATE,
) -> DataFrame:
    """For every date in [first, last]: bookings and revenue from the 1st of its month to the date.

    The spine starts at the first day of ``first``'s month so earlier bookings of
    that month still count; it is filtered to the range at the end.
    """
    spine = date_spine(spark, first.replace(day=1), last)
    daily = _daily(bookings)
    w = (
        Window.partitionBy(F.trunc("date", "month"))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = spine.join(daily, "date", "left")
    return (
        joined.select(
            "date",
            F.coalesce(F.sum("n").over(w), F.lit(0)).cast("long").alias("reservations_mtd"),
            F.sum("amount").over(w).cast("decimal(22,2)").alias("revenue_mtd"),
        )
        .filter(F.col("date") >= F.lit(first))
    )


def _monthly_counts(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy(F.trunc(F.to_date("pickup_datetime"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("reservations")
    )


def _calendar_months(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    return (
        date_spine(spark, first, last)
        .groupBy(F.trunc("date", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).cast("int").alias("calendar_days"))
    )


def bookings_vs_previous_month(
    spark: SparkSession,
    bookings: DataFrame,
    first: dt.date = DEFAULT_FIRST_DATE,
    last: dt.date = DEFAULT_LAST_DATE,
) -> DataFrame:
    """Month-over-month change in bookings, as a fraction, for every calendar month."""
    months = _calendar_months(spark, first, last).select("month_start")
    counts = _monthly_counts(bookings)
    prev = counts.select(F.add_months("month_start", 1).alias("month_start"), F.col("reservations").alias("previous"))
    out = months.join(counts, "month_start", "left").join(prev, "month_start", "left")
    r = F.coalesce(F.col("reservations"), F.lit(0)).cast("long")
    p = F.coalesce(F.col("previous"), F.lit(0)).cast("long")
    return out.select(
        F.date_format("month_start", "yyyy-MM").alias("mes"),
        r.alias("reservations"),
        p.alias("previous"),
        F.when(p == 0, F.lit(0.0)).otherwise((r - p).cast("double") / p.cast("double")).alias("change"),
    )


def daily_occupancy_by_month(
    spark: SparkSession,
    bookings: DataFrame,
    first: dt.date = DEFAULT_FIRST_DATE,
    last: dt.date = DEFAULT_LAST_DATE,
) -> DataFrame:
    """Bookings per calendar day of each month, empty days included in the divisor."""
    months = _calendar_months(spark, first, last)
    out = months.join(_monthly_counts(bookings), "month_start", "left")
    r = F.coalesce(F.col("reservations"), F.lit(0)).cast("long")
    return out.select(
        F.date_format("month_start", "yyyy-MM").alias("mes"),
        r.alias("reservations"),
        "calendar_days",
        (r.cast("double") / F.col("calendar_days").cast("double")).alias("daily_occupancy"),
    )


def group_measures_by_month(
    bookings: DataFrame, brands: DataFrame, group_a: str = GROUP_A, group_b: str = GROUP_B
) -> DataFrame:
    """Revenue and no-show % of two brand groups per pickup month; unknown brands count in neither."""
    g = F.col("brand_group")
    ns = F.col("status") == F.lit(NO_SHOW)
    agg = (
        bookings.join(broadcast_if_small(brands.select("brand_id", "brand_group")), "brand_id", "left")
        .groupBy(month_label("pickup_datetime").alias("mes"))
        .agg(
            F.sum(F.when(g == F.lit(group_a), F.col("total_amount"))).alias("revenue_a"),
            F.sum(F.when(g == F.lit(group_b), F.col("total_amount"))).alias("revenue_b"),
            F.count_if(g == F.lit(group_a)).alias("n_a"),
            F.count_if(g == F.lit(group_b)).alias("n_b"),
            F.count_if((g == F.lit(group_a)) & ns).alias("ns_a"),
            F.count_if((g == F.lit(group_b)) & ns).alias("ns_b"),
        )
    )
    return agg.select(
        "mes", "revenue_a", "revenue_b",
        pct_or_zero("ns_a", "n_a").alias("no_show_pct_a"),
        pct_or_zero("ns_b", "n_b").alias("no_show_pct_b"),
    )


def _fixed(dec: Column, k: int) -> Column:
    """Text of a value already rounded to ``k`` places, without separators."""
    return dec.cast(f"decimal(38,{k})").cast("string")


def kpi_labels_by_month(bookings: DataFrame, target: float = NO_SHOW_TARGET) -> DataFrame:
    """The dashboard's card texts per pickup month."""
    agg = bookings.groupBy(month_label("pickup_datetime").alias("mes")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == F.lit(NO_SHOW)).alias("ns"),
        F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("amount_n"),
    )
    p_exact_ok = F.col("ns") * 100 <= F.col("n") * F.lit(float(target))
    p1 = _fixed(decimal_ratio(F.col("ns") * 100, "n", 1, 38), 1)
    rev = F.col("revenue")
    millions = _fixed(decimal_ratio(cents(rev), F.lit(100_000_000), 2, 38), 2)
    thousands = _fixed(decimal_ratio(cents(rev), F.lit(100_000), 1, 38), 1)
    ticket = decimal_ratio(cents(rev), F.col("amount_n") * 100, 2, 38)
    return agg.select(
        "mes",
        F.concat(F.when(p_exact_ok, F.lit("✅ ")).otherwise(F.lit("⚠️ ")), p1, F.lit("%"))
        .alias("no_show_vs_target"),
        F.when(rev.isNull(), F.lit(None).cast("string"))
        .when(rev >= F.lit(1_000_000), F.concat(F.lit("$"), millions, F.lit("M")))
        .otherwise(F.concat(F.lit("$"), thousands, F.lit("K")))
        .alias("revenue_label"),
        F.concat(p1, F.lit("%")).alias("no_show_rate_label"),
        F.concat(F.lit("$"), F.format_number(ticket, 2)).alias("avg_ticket_label"),
    )


def brand_revenue_rank(bookings: DataFrame, brands: DataFrame) -> DataFrame:
    """Every brand ranked by revenue, highest first; brands without bookings have revenue 0.

    Bookings are reduced to one row per brand id before meeting the brand table;
    the rank window then runs over the brand table's rows only.
    """
    per_brand = bookings.groupBy("brand_id").agg(F.sum("total_amount").alias("revenue"))
    members = broadcast_if_small(brands.select("brand_id", "brand_name"))
    out = members.join(per_brand, "brand_id", "left").select(
        "brand_name", F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue")
    )
    return out.withColumn("revenue_rank", F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("int"))


def agency_no_show_rank(bookings: DataFrame, agencies: DataFrame) -> DataFrame:
    """Every channel ranked by no-show %, worst first; channels without bookings have 0."""
    per_agency = bookings.groupBy("agency_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == F.lit(NO_SHOW)).alias("ns")
    )
    members = broadcast_if_small(agencies.select("agency_id", "agency_name"))
    out = members.join(per_agency, "agency_id", "left").select(
        "agency_name", pct_or_zero("ns", "n").alias("no_show_pct")
    )
    return out.withColumn("no_show_rank", F.rank().over(Window.orderBy(F.col("no_show_pct").desc())).cast("int"))


def brand_revenue_month_over_month(bookings: DataFrame, brands: DataFrame) -> DataFrame:
    """Monthly revenue per brand against the same brand's previous calendar month."""
    agg = (
        bookings.join(broadcast_if_small(brands.select("brand_id", "brand_name")), "brand_id")
        .groupBy("brand_name", F.trunc(F.to_date("pickup_datetime"), "month").alias("month_start"))
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
        .withColumn("_midx", _month_index(F.col("month_start")))
    )
    prev = _previous_month_value("revenue", "brand_name")
    out = agg.select("brand_name", "month_start", "revenue", prev.alias("previous"))
    return out.select(
        "brand_name",
        F.date_format("month_start", "yyyy-MM").alias("mes"),
        "revenue",
        "previous",
        F.try_divide((F.col("revenue") - F.col("previous")).cast("double"), F.col("previous").cast("double"))
        .alias("change"),
    )


def _stack(rows: list[tuple[str, Column, Column, Column]]) -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(kpi).alias("kpi"),
                    value.cast("double").alias("value"),
                    target.cast("double").alias("target"),
                    met.cast("boolean").alias("met"),
                )
                for kpi, value, target, met in rows
            ]
        )
    )


def kpi_target_scorecard(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Each month's six business KPIs, their targets and whether they were met.

    One aggregation pass per fact produces a row per month; the six KPIs are then
    unpivoted with ``inline`` so the fact is scanned once, not once per KPI.
    """
    monthly = bookings.groupBy(F.trunc(F.to_date("pickup_datetime"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == F.lit(NO_SHOW)).alias("ns"),
        F.sum("total_amount").alias("revenue"),
        F.count_distinct(F.to_date("pickup_datetime")).alias("days"),
        F.sum("rental_days").alias("days_rented"),
    )
    per_day = F.col("revenue").cast("double") / F.col("days").cast("double")
    with_prev = monthly.withColumn("daily_revenue", per_day).withColumn(
        "_midx", _month_index(F.col("month_start"))
    )
    with_prev = with_prev.withColumn("prev_daily_revenue", _previous_month_value("daily_revenue")).withColumn(
        "prev_exists", F.max(F.lit(1)).over(Window.orderBy("_midx").rangeBetween(-1, -1)).isNotNull()
    )
    no_show = pct("ns", "n")
    ticket = F.col("revenue").cast("double") / F.col("n").cast("double")
    day_n = F.col("n").cast("double") / F.col("days").cast("double")
    duration = F.col("days_rented").cast("double") / F.col("n").cast("double")
    booking_kpis = with_prev.select(
        F.date_format("month_start", "yyyy-MM").alias("mes"),
        _stack(
            [
                ("no_show_rate", no_show, F.lit(NO_SHOW_TARGET), no_show < NO_SHOW_TARGET),
                (
                    "daily_revenue",
                    F.col("daily_revenue"),
                    F.lit(None),
                    F.when(F.col("prev_exists"), F.col("daily_revenue") > F.col("prev_daily_revenue")),
                ),
                ("avg_ticket", ticket, F.lit(AVG_TICKET_TARGET), ticket >= AVG_TICKET_TARGET),
                ("daily_bookings", day_n, F.lit(DAILY_BOOKINGS_TARGET), day_n >= DAILY_BOOKINGS_TARGET),
                ("rental_duration", duration, F.lit(RENTAL_DURATION_TARGET), duration >= RENTAL_DURATION_TARGET),
            ]
        ),
    )
    fmonthly = flights.groupBy(month_label("arrival_datetime").alias("mes")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == F.lit("delayed")).alias("dl")
    )
    delay = pct("dl", "n")
    flight_kpis = fmonthly.select(
        "mes", _stack([("flight_delays", delay, F.lit(FLIGHT_DELAY_TARGET), delay < FLIGHT_DELAY_TARGET)])
    )
    return booking_kpis.select("kpi", "mes", "value", "target", "met").unionByName(
        flight_kpis.select("kpi", "mes", "value", "target", "met")
    )


def season_weekend_summary(
    spark: SparkSession,
    bookings: DataFrame,
    first: dt.date = DEFAULT_FIRST_DATE,
    last: dt.date = DEFAULT_LAST_DATE,
) -> DataFrame:
    """Demand per calendar day in high/low season and on weekdays/weekends."""
    daily = bookings.groupBy(F.to_date("pickup_datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("amount"),
        F.count_if(F.col("status") == F.lit(NO_SHOW)).alias("ns"),
    )
    cal = bounded(build_calendar(spark, first, last).select("date", "season", "is_weekend"))
    agg = daily.join(cal, "date", "right").groupBy("season", "is_weekend").agg(
        F.count(F.lit(1)).alias("calendar_days"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("bookings"),
        F.sum("amount").cast("decimal(22,2)").alias("revenue"),
        F.coalesce(F.sum("ns"), F.lit(0)).cast("long").alias("ns"),
    )
    return agg.select(
        "season", "is_weekend", "calendar_days", "bookings",
        safe_divide("bookings", "calendar_days").alias("bookings_per_day"),
        "revenue",
        pct_or_zero("ns", "bookings").alias("no_show_pct"),
    )


__all__ = [
    "avg_daily_revenue_by_month",
    "month_to_date_daily",
    "bookings_vs_previous_month",
    "daily_occupancy_by_month",
    "group_measures_by_month",
    "kpi_labels_by_month",
    "brand_revenue_rank",
    "agency_no_show_rank",
    "brand_revenue_month_over_month",
    "kpi_target_scorecard",
    "season_weekend_summary",
]
