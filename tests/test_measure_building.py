"""Measures built from others, on a few bookings and flights made up for the test."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.numeric import pct_or_zero
from fleetlens.operators.calendar import build_calendar
from fleetlens.operators.ranking import rank_within
from fleetlens.plans.measures import (
    Star,
    derived_measure,
    evaluate_measures,
    filtered_measure,
    previous_month,
    rank_members,
)


@pytest.fixture(scope="module")
def star(spark):
    def at(month, day):
        return dt.datetime(2026, month, day, 10)

    # (id, brand, customer, pickup, amount, status); January lies before the calendar.
    booked = [
        (1, 1, 7, at(1, 5), 100, "completada"), (2, 1, 7, at(1, 9), 50, "no_show"), (3, 2, 8, at(1, 9), 30, "no_show"),
        (4, 1, 7, at(2, 1), 80, "completada"), (5, 2, 9, at(2, 2), None, "no_show"), (6, None, 9, at(4, 2), 20, "activa"),
    ]
    rows = [(i, b, c, None, None, t, t, 2, None if a is None else decimal.Decimal(a), None, s, False, False, t) for i, b, c, t, a, s in booked]
    bookings = spark.createDataFrame(rows, """reservation_id long, brand_id int, customer_id long, category_id int, agency_id int,
        pickup_datetime timestamp_ntz, return_datetime timestamp_ntz, rental_days int, total_amount decimal(12,2),
        daily_rate_applied decimal(12,2), status string, is_vip boolean, is_corporate boolean, created_at timestamp_ntz""")
    flown = [(1, 1, "AAA", at(1, 3), 100, "delayed"), (2, 1, "BBB", at(1, 4), 300, "on_time"), (3, 2, "AAA", at(2, 4), 50, "delayed")]
    flights = spark.createDataFrame(
        [(i, a, "X1", o, t, True, p, p, None, s, t) for i, a, o, t, p, s in flown],
        """flight_id long, airline_id int, flight_number string, origin string, arrival_datetime timestamp_ntz, is_international boolean,
        passengers_estimated int, passengers_actual int, gate string, status string, reported_at timestamp_ntz""",
    )
    customers = spark.createDataFrame(
        [(7, "A", "A", "a@x.example", None), (8, "B", "B", None, None), (9, "C", "C", "c@x.example", None), (10, "D", "D", "d@x.example", None)],
        "customer_id long, first_name string, last_name string, email string, phone string",
    )
    brands = spark.createDataFrame([(1, "One", "G", "a"), (2, "Two", "H", "a")], "brand_id int, brand_name string, brand_group string, priority string")
    airlines = spark.createDataFrame([(1, "A1", "Air"), (2, "B1", "Bee")], "airline_id int, airline_code string, airline_name string")
    none = spark.createDataFrame([], "agency_id int, agency_name string, is_online boolean, commission_pct int")
    categories = spark.createDataFrame([], "category_id int, category_name string, daily_rate decimal(12,2), multiplier double")
    return Star(bookings, flights, customers, brands, categories, none, airlines, build_calendar(spark, dt.date(2026, 2, 1), dt.date(2026, 4, 30)))


def test_any_measure_of_the_month_before(star):
    built = [previous_month(f"{m}_before_test", m).name for m in ("unique_customers", "no_show_pct", "avg_ticket", "delay_pct", "total_passengers")]
    found = {r.month: tuple(r)[1:] for r in evaluate_measures(star, built, by=("month",)).collect()}
    assert found == {2: (2, pytest.approx(200 / 3), 60.0, 50.0, 400), 3: (2, 50.0, 80.0, 100.0, 50), 4: (0, 0.0, None, 0.0, None)}
    # One day looks at the whole month before it, and other groupings and filters stay.
    day = evaluate_measures(star, built[:1], by=("brand_name",), where={"date": dt.date(2026, 2, 14), "status": "no_show"})
    assert {tuple(r) for r in day.collect()} == {("One", 1), ("Two", 1)}


def test_filters_add_up_and_the_innermost_holds(star):
    filtered_measure("no_show_pct_g_test", "no_show_pct", "brand_group", "G")
    filtered_measure("no_show_pct_g_january_test", "no_show_pct_g_test", "mes", "2026-01")
    filtered_measure("still_no_shows_test", "no_shows", "status", "activa")
    names = ["no_show_pct_g_test", "no_show_pct_g_january_test", "still_no_shows_test"]
    assert tuple(evaluate_measures(star, names).first()) == (pytest.approx(100 / 3), 50.0, 3)
    by_group = evaluate_measures(star, names[:2], by=("brand_group", "mes")).collect()
    assert {r.no_show_pct_g_january_test for r in by_group} == {50.0}
    assert {(r.mes, r.no_show_pct_g_test) for r in by_group} == {("2026-01", 50.0), ("2026-02", 0.0), ("2026-04", 0.0)}


def test_formulas_over_flights_count_flights(star):
    twice = derived_measure("twice_flights_test", ["total_flights"], lambda n: n * 2)
    assert twice.fact == "flights" and evaluate_measures(star, [twice.name]).first()[0] == 6
    with pytest.raises(ValueError, match="mix"):
        derived_measure("mixed_test", ["total_flights", "total_reservations"], pct_or_zero)
    with pytest.raises(ValueError, match="no column"):
        filtered_measure("misplaced_test", "total_flights", "brand_group", "G")


def test_ranks_over_any_column(star):
    def ranks(base, column, **options):
        rank_members("rank_test", base, column)
        return {tuple(r)[:-1]: r.rank_test for r in evaluate_measures(star, ["rank_test"], by=(column, *options.pop("others", ())), **options).collect()}

    assert ranks("total_revenue", "status") == {("completada",): 1, ("no_show",): 2, ("activa",): 3}
    assert ranks("delay_pct", "origin") == {("AAA",): 1, ("BBB",): 2}
    assert ranks("total_revenue", "customer_id") == {(7,): 1, (8,): 2, (9,): 3, (10,): 4}
    assert ranks("total_revenue", "email") == {("a@x.example",): 1, (None,): 2, ("c@x.example",): 3, ("d@x.example",): 4}
    assert ranks("total_reservations", "customer_id", others=("mes",)) == {
        (7, "2026-01"): 1, (8, "2026-01"): 2, (7, "2026-02"): 1, (9, "2026-02"): 1, (9, "2026-04"): 1
    }


def test_rank_within_groups_equals_a_window(spark):
    rows = spark.range(3000).select((F.col("id") % 4).alias("g"), F.pmod(F.hash("id"), F.lit(97)).alias("v"))
    rows = rows.withColumn("g", F.nullif("g", F.lit(3)))
    found = rank_within(rows, ["g"], "v", "place").collect()
    plain = rows.withColumn("place", F.expr("rank() over (partition by g order by v desc)")).collect()
    assert sorted(map(str, found)) == sorted(map(str, plain))
