"""Measures evaluated at several grains: identities between measures and filter-replacement rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.plans.measures import MEASURE_ORDER, Star, evaluate_measures


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    return Star.from_sources(spark, odd_dir)


def test_status_counts_add_up(star):
    row = evaluate_measures(
        star, ["total_reservations", "active_reservations", "completed_reservations", "cancelled_reservations",
               "no_shows"]
    ).first()
    assert row.active_reservations + row.completed_reservations + row.cancelled_reservations + row.no_shows == \
        row.total_reservations


def test_group_revenues_add_up_to_known_brands(star):
    row = evaluate_measures(star, ["revenue_enterprise", "revenue_anc"]).first()
    known = star.bookings.join(star.brands, "brand_id").agg(F.sum("total_amount")).first()[0]
    assert row.revenue_enterprise + row.revenue_anc == known


def test_built_in_filter_replaces_grouping(star):
    rows = evaluate_measures(star, ["no_shows"], by=("status",)).collect()
    assert len({r.no_shows for r in rows}) == 1
    rows = evaluate_measures(star, ["revenue_enterprise"], by=("brand_group",)).collect()
    assert len({r.revenue_enterprise for r in rows}) == 1


def test_built_in_filter_intersects_other_columns(star):
    rows = {r.brand_name: r.revenue_enterprise for r in
            evaluate_measures(star, ["revenue_enterprise"], by=("brand_name",)).collect()}
    groups = {r.brand_name: r.brand_group for r in star.brands.collect()}
    for name, value in rows.items():
        if groups.get(name) != "Meridia Holdings":
            assert value is None


def test_month_end_mtd_equals_month_total(star):
    daily = evaluate_measures(star, ["reservations_mtd"], by=("date",), where={"year": 2026, "month": 5})
    last = daily.orderBy(F.col("date").desc()).first().reservations_mtd
    month = evaluate_measures(star, ["total_reservations"], by=("year", "month"),
                              where={"year": 2026, "month": 5}).first().total_reservations
    assert last == month


def test_rank_keeps_position_under_filter(star):
    all_ranks = {r.brand_name: r.brand_revenue_rank for r in
                 evaluate_measures(star, ["brand_revenue_rank"], by=("brand_name",)).collect()}
    one = evaluate_measures(star, ["brand_revenue_rank"], by=("brand_name",), where={"brand_name": "Ridgecar"}).first()
    assert one.brand_revenue_rank == all_ranks["Ridgecar"]
    assert len(all_ranks) == star.brands.count()


def test_every_measure_evaluates_by_month(star):
    df = evaluate_measures(star, MEASURE_ORDER, by=("year", "month"))
    assert df.columns == ["year", "month", *MEASURE_ORDER]
    assert df.count() >= 18


def test_user_defined_measures(star):
    from fleetlens.plans.measures import derived_measure, filtered_measure, month_to_date, rank_members

    filtered_measure("weekend_revenue_test", "total_revenue", "is_weekend", True)
    month_to_date("cancelled_mtd_test", "total_reservations")
    rank_members("brand_volume_rank_test", "total_reservations", "brand_name")
    derived_measure("revenue_per_booking_test", ["total_revenue", "total_reservations"],
                    lambda r, n: F.try_divide(r.cast("double"), n.cast("double")))
    row = evaluate_measures(star, ["weekend_revenue_test", "revenue_per_booking_test"]).first()
    weekend = star.bookings.filter(F.weekday(F.to_date("pickup_datetime")) >= 5).agg(F.sum("total_amount")).first()[0]
    assert row.weekend_revenue_test == weekend
    ranks = evaluate_measures(star, ["brand_volume_rank_test"], by=("brand_name",)).collect()
    assert sorted(r.brand_volume_rank_test for r in ranks)[0] == 1


def test_month_to_date_keeps_the_filter_of_its_measure(star):
    from fleetlens.plans.measures import month_to_date

    month_to_date("no_shows_mtd_test", "no_shows")
    got = {(r.year, r.month): r for r in evaluate_measures(star, ["no_shows_mtd_test", "no_shows"], by=("year", "month")).collect()}
    assert got and sum(r.no_shows for r in got.values() if r.no_shows) > 0
    for r in got.values():
        assert r.no_shows_mtd_test == (r.no_shows or 0)


def test_unsuitable_measures_and_unknown_columns_raise(star):
    from fleetlens.plans.measures import derived_measure, filtered_measure, month_to_date

    with pytest.raises(ValueError, match="brand$"):
        evaluate_measures(star, ["total_reservations"], where={"brand": "x"})
    for build in (
        lambda: filtered_measure("x_test", "revenue_mtd", "is_weekend", True),
        lambda: derived_measure("x_test", ["brand_revenue_rank"], lambda r: r),
        lambda: month_to_date("x_test", "unique_customers"),
    ):
        with pytest.raises(ValueError):
            build()


def test_members_without_bookings_are_ranked_in_every_month(star):
    from fleetlens.plans.measures import rank_members

    rank_members("idle_first_test", "total_reservations", "brand_name", descending=False)
    ranks = evaluate_measures(star, ["idle_first_test"], by=("brand_name", "year", "month")).collect()
    booked = {r[0] for r in star.bookings.join(star.brands, "brand_id").select("brand_name").distinct().collect()}
    idle = {r.brand_name for r in star.brands.collect()} - booked
    assert idle
    assert {r.idle_first_test for r in ranks if r.brand_name in idle} == {1}


def test_known_answers_on_hand_built_bookings(spark):
    from test_rounding_and_calendar import _fixture

    from fleetlens.operators.calendar import build_calendar

    bookings, brands, customers, categories, agencies = _fixture(spark)
    empty_flights = spark.createDataFrame([], "flight_id long, airline_id int, flight_number string, origin string, "
                                              "arrival_datetime timestamp_ntz, is_international boolean, "
                                              "passengers_estimated int, passengers_actual int, gate string, "
                                              "status string, reported_at timestamp_ntz")
    airlines = spark.createDataFrame([], "airline_id int, airline_code string, airline_name string")
    star = Star(bookings, empty_flights, customers, brands, categories, agencies, airlines, build_calendar(spark))
    import decimal

    D = decimal.Decimal
    row = evaluate_measures(star, ["total_reservations", "no_shows", "no_show_pct", "no_show_loss", "total_revenue",
                                   "avg_daily_revenue", "unique_customers", "daily_occupancy",
                                   "no_show_vs_target", "no_show_rate_label"]).first()
    assert (row.total_reservations, row.no_shows, row.no_show_pct) == (8, 2, 25.0)
    assert (row.no_show_loss, row.total_revenue) == (D("79.10"), D("514.15"))
    assert abs(row.avg_daily_revenue - 514.15 / 7) < 1e-9
    assert row.unique_customers == 3
    assert abs(row.daily_occupancy - 8 / 576) < 1e-12
    assert (row.no_show_vs_target, row.no_show_rate_label) == ("⚠️ 25.0%", "25.0%")

    mtd = {r.date.isoformat(): (r.reservations_mtd, r.revenue_mtd) for r in
           evaluate_measures(star, ["reservations_mtd", "revenue_mtd"], by=("date",),
                             where={"year": 2026, "month": [4, 5, 6]}).collect()}
    assert mtd["2026-04-01"] == (4, D("248.60"))
    assert mtd["2026-04-02"] == (4, D("248.60"))
    assert mtd["2026-04-30"][0] == 6
    assert mtd["2026-05-01"] == (1, D("28.25"))
    assert mtd["2026-05-31"] == (2, D("28.25"))
    assert mtd["2026-06-01"] == (0, None)

    prev = {r.month: r.reservations_vs_prev_month for r in
            evaluate_measures(star, ["reservations_vs_prev_month"], by=("month",),
                              where={"year": 2026, "month": [4, 5, 6, 7]}).collect()}
    assert prev[4] == 0.0 and abs(prev[5] - (2 - 6) / 6) < 1e-12 and prev[6] == -1.0 and prev[7] == 0.0

    ranks = {r.brand_name: r.brand_revenue_rank for r in
             evaluate_measures(star, ["brand_revenue_rank"], by=("brand_name",)).collect()}
    assert ranks == {"B3": 1, "B1": 2, "B2": 2, "B4": 4}
    by_status = evaluate_measures(star, ["no_shows"], by=("status",)).collect()
    assert {r.no_shows for r in by_status} == {2} and len(by_status) == 4
