"""The seven operational reports, over current bookings and current flights.

Each function takes already-deduplicated facts (see
:mod:`fleetlens.operators.latest`) and lookup tables, and returns a lazy,
ordered DataFrame with the report's display columns. All rounding is exact
half-away-from-zero (:mod:`fleetlens.functions.numeric`). Every aggregate
runs as a partial (map-side) aggregation followed by one shuffle on the
report's grouping keys; lookups join by broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.dates import clock_hhmm, month_label
from fleetlens.functions.numeric import mean_money, ratio, round_money
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.latest import partitions_needed
from fleetlens.operators.ranking import number_rows

DEFAULT_AS_OF = dt.date(2026, 6, 25)
# The online travel agency whose bookings the counter tags in the day's plan.
DEFAULT_TAGGED_AGENCY = "Voyalo"

NO_SHOW = "no_show"
ACTIVE = "activa"
COMPLETED = "completada"
CANCELLED = "cancelada"


def _is(col: str, value: str):
    return F.col(col) == F.lit(value)


def daily_game_plan(
    bookings: DataFrame,
    brands: DataFrame,
    customers: DataFrame,
    categories: DataFrame,
    agencies: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    tagged_agency: str = DEFAULT_TAGGED_AGENCY,
) -> DataFrame:
    """Active bookings picked up on ``as_of``, numbered within brand and tagged.

    ``bookings`` and ``customers`` are current versions. Brand, customer and
    category must exist; the agency may be missing. Numbering is by pickup time,
    then reservation_id, within brand, and a brand's bookings may fill many tasks.
    """
    day = (
        bookings.filter(_is("status", ACTIVE) & (F.to_date("pickup_datetime") == F.lit(as_of)))
        .select("reservation_id", "brand_id", "customer_id", "category_id", "agency_id",
                "pickup_datetime", "rental_days", "total_amount")
    )
    cust = customers.select("customer_id", "first_name", "last_name",
                            F.col("is_vip").alias("c_vip"), F.col("is_corporate").alias("c_corp"))
    joined = (
        day.join(broadcast_if_small(brands.select("brand_id", "brand_name")), "brand_id")
        .join(cust, "customer_id")
        .join(broadcast_if_small(categories.select("category_id", "category_name")), "category_id")
        .join(broadcast_if_small(agencies.select("agency_id", "agency_name")), "agency_id", "left")
    )
    tag = (
        F.when(F.col("c_vip"), F.lit("* MAIN VIP*"))
        .when(F.col("agency_name") == F.lit(tagged_agency), F.lit(f"* {tagged_agency.upper()}*"))
        .when(F.col("c_corp"), F.lit("* CORPORATE*"))
        .otherwise(F.lit(""))
    )
    numbered = number_rows(joined, "brand_name", ["pickup_datetime", "reservation_id"], "letra")
    return (
        numbered.select(
            F.col("letra").cast("int").alias("letra"),
            "reservation_id",
            F.concat(F.col("brand_name"), F.lit(" //")).alias("marca"),
            tag.alias("tipo_vip"),
            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("cliente"),
            clock_hhmm("pickup_datetime").alias("hora_recogida"),
            F.col("category_name").alias("tipo_vehiculo"),
            F.col("rental_days").alias("dias"),
            F.col("total_amount").alias("monto"),
            "brand_name",
            "pickup_datetime",
        )
        .orderBy("brand_name", "pickup_datetime", "reservation_id")
        .drop("brand_name", "pickup_datetime")
    )


def _money_aggs(prefix: str = ""):
    return [
        F.sum("total_amount").alias(f"{prefix}amount_sum"),
        F.count("total_amount").alias(f"{prefix}amount_n"),
    ]


def no_show_by_brand_month(bookings: DataFrame, brands: DataFrame) -> DataFrame:
    """No-show volume, rate and lost revenue per brand and pickup month."""
    agg = (
        bookings.join(broadcast_if_small(brands.select("brand_id", "brand_name")), "brand_id")
        .groupBy("brand_name", month_label("pickup_datetime").alias("mes"))
        .agg(
            F.count(F.lit(1)).alias("total_reservas"),
            F.count_if(_is("status", NO_SHOW)).alias("no_shows"),
            *_money_aggs(),
            F.sum(F.when(_is("status", NO_SHOW), F.col("total_amount"))).alias("loss"),
        )
    )
    return agg.select(
        "brand_name",
        "mes",
        "total_reservas",
        "no_shows",
        ratio(F.col("no_shows") * 100, "total_reservas", 1).alias("no_show_pct"),
        mean_money("amount_sum", "amount_n").alias("avg_ticket"),
        F.col("amount_sum").cast("decimal(22,2)").alias("revenue_total"),
        F.coalesce(round_money("loss"), F.lit(0).cast("decimal(22,2)")).alias("perdida_no_show"),
    ).orderBy("mes", "brand_name")


def pickup_peak_hours(bookings: DataFrame, brands: DataFrame) -> DataFrame:
    """Active and completed pickups and mean ticket by hour of day and brand."""
    agg = (
        bookings.filter(F.col("status").isin(ACTIVE, COMPLETED))
        .join(broadcast_if_small(brands.select("brand_id", "brand_name")), "brand_id")
        .groupBy(F.hour("pickup_datetime").alias("hora"), "brand_name")
        .agg(F.count(F.lit(1)).alias("reservas"), *_money_aggs())
    )
    return agg.select(
        "hora", "brand_name", "reservas", mean_money("amount_sum", "amount_n").alias("ticket_promedio")
    ).orderBy("hora", "brand_name")


def daily_kpis(bookings: DataFrame) -> DataFrame:
    """Daily executive KPIs per pickup date; reads the booking fact only."""
    return daily_kpis_finish(daily_kpi_sums(bookings))


def daily_kpi_sums(bookings: DataFrame) -> DataFrame:
    """Per pickup date, the counts and exact sums the daily KPIs are computed from.

    Counting customers takes a row per date and customer, nearly as many as there are bookings, so large
    tables are dealt out by both to partitions that do not grow with the table.
    """
    dated = bookings.withColumn("fecha", F.to_date("pickup_datetime"))
    needed = partitions_needed(bookings, spread=4)
    if needed:
        dated = dated.repartition(needed, "fecha", "customer_id")
    return dated.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("reservas_totales"),
        F.count_distinct("customer_id").alias("clientes_unicos"),
        F.count_if(_is("status", NO_SHOW)).alias("no_shows"),
        F.count_if(_is("status", CANCELLED)).alias("cancelaciones"),
        F.sum("rental_days").alias("days_sum"),
        *_money_aggs(),
        F.count_if(F.col("is_vip")).alias("reservas_vip"),
        F.count_if(F.col("is_corporate")).alias("reservas_corp"),
    )


def daily_kpis_finish(agg: DataFrame) -> DataFrame:
    """Turn per-date partial sums into the daily KPI columns (shared by the restatement job)."""
    return agg.select(
        "fecha",
        "reservas_totales",
        "clientes_unicos",
        "no_shows",
        "cancelaciones",
        ratio("days_sum", "reservas_totales", 1).alias("avg_duracion"),
        round_money("amount_sum").alias("revenue_total"),
        mean_money("amount_sum", "amount_n").alias("ticket_promedio"),
        "reservas_vip",
        "reservas_corp",
    ).orderBy("fecha")


def agency_profitability(bookings: DataFrame, agencies: DataFrame) -> DataFrame:
    """Gross, commission and net revenue per sales channel, largest first."""
    agg = (
        bookings.join(
            broadcast_if_small(agencies.select("agency_id", "agency_name", "commission_pct")), "agency_id"
        )
        .groupBy("agency_name", "commission_pct")
        .agg(
            F.count(F.lit(1)).alias("reservas"),
            *_money_aggs(),
            F.count_if(_is("status", NO_SHOW)).alias("no_shows"),
        )
    )
    gross = F.col("amount_sum")
    pct = F.col("commission_pct").cast("decimal(10,0)")
    return agg.select(
        "agency_name",
        "reservas",
        round_money(gross).alias("revenue_bruto"),
        round_money(gross * pct / 100).alias("comision"),
        round_money(gross * (F.lit(100).cast("decimal(10,0)") - pct) / 100).alias("revenue_neto"),
        mean_money("amount_sum", "amount_n").alias("ticket_promedio"),
        ratio(F.col("no_shows") * 100, "reservas", 1).alias("no_show_pct"),
    ).orderBy(F.col("reservas").desc(), "agency_name")


def daily_flight_flow(flights: DataFrame) -> DataFrame:
    """Arrivals per day: totals, international split, passengers and delays."""
    agg = flights.groupBy(F.to_date("arrival_datetime").alias("fecha")).agg(
        F.count(F.lit(1)).alias("vuelos_totales"),
        F.count_if(F.col("is_international")).alias("vuelos_internacionales"),
        F.count_if(~F.col("is_international")).alias("vuelos_nacionales"),
        F.sum(F.col("passengers_actual").cast("long")).alias("pasajeros_totales"),
        F.count("passengers_actual").alias("pax_n"),
        F.count_if(_is("status", "delayed")).alias("vuelos_retrasados"),
    )
    return agg.select(
        "fecha",
        "vuelos_totales",
        "vuelos_internacionales",
        "vuelos_nacionales",
        "pasajeros_totales",
        ratio("pasajeros_totales", "pax_n", 0).alias("avg_pasajeros"),
        "vuelos_retrasados",
        ratio(F.col("vuelos_retrasados") * 100, "vuelos_totales", 1).alias("retraso_pct"),
    ).orderBy("fecha")


def group_comparison(bookings: DataFrame, brands: DataFrame) -> DataFrame:
    """The brand groups side by side, highest revenue first."""
    agg = (
        bookings.join(broadcast_if_small(brands.select("brand_id", "brand_group")), "brand_id")
        .groupBy("brand_group")
        .agg(
            *_money_aggs(),
            F.sum("rental_days").alias("days_sum"),
            F.count(F.lit(1)).alias("total_reservas"),
            F.count_if(_is("status", NO_SHOW)).alias("no_shows"),
        )
    )
    return agg.select(
        "brand_group",
        mean_money("amount_sum", "amount_n").alias("ticket_promedio"),
        ratio("days_sum", "total_reservas", 1).alias("duracion_promedio"),
        "total_reservas",
        ratio(F.col("no_shows") * 100, "total_reservas", 1).alias("no_show_pct"),
        round_money("amount_sum").alias("revenue_total"),
    ).orderBy(F.col("revenue_total").desc(), "brand_group")


#: The seven reports, and the column that says how many bookings or flights a row covers (None: one each).
REPORT_ITEMS = {
    "daily_game_plan": None,
    "no_show_by_brand_month": "total_reservas",
    "pickup_peak_hours": "reservas",
    "daily_kpis": "reservas_totales",
    "agency_profitability": "reservas",
    "daily_flight_flow": "vuelos_totales",
    "group_comparison": "total_reservas",
}


def operational_reports(day_bookings: DataFrame, bookings: DataFrame, flights: DataFrame, customers: DataFrame,
                        lookups: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All seven reports over current facts; ``day_bookings`` holds at least the bookings picked up on ``as_of``."""
    brands, agencies = lookups["brands"], lookups["agencies"]
    return {
        "daily_game_plan": daily_game_plan(day_bookings, brands, customers, lookups["vehicle_categories"], agencies, as_of),
        "no_show_by_brand_month": no_show_by_brand_month(bookings, brands),
        "pickup_peak_hours": pickup_peak_hours(bookings, brands),
        "daily_kpis": daily_kpis(bookings),
        "agency_profitability": agency_profitability(bookings, agencies),
        "daily_flight_flow": daily_flight_flow(flights),
        "group_comparison": group_comparison(bookings, brands),
    }


__all__ = [
    "daily_game_plan",
    "no_show_by_brand_month",
    "pickup_peak_hours",
    "daily_kpis",
    "daily_kpi_sums",
    "daily_kpis_finish",
    "agency_profitability",
    "daily_flight_flow",
    "group_comparison",
    "operational_reports",
    "REPORT_ITEMS",
]
