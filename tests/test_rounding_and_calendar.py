"""Exact rounding, calendar parts and a hand-built booking set with ties, nulls and half cents."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from pyspark.sql import functions as F

from fleetlens.functions.numeric import decimal_ratio, mean_money, ratio
from fleetlens.operators.calendar import build_calendar
from fleetlens.plans import reports
from fleetlens.sources.schemas import AGENCIES, BRANDS, CUSTOMERS, RESERVATIONS, VEHICLE_CATEGORIES

D = decimal.Decimal


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 2), (-5, 2), (1, 3), (2, 0)], "n long, d long")
    got = [r[0] for r in df.select(ratio("n", "d", 2)).collect()]
    assert got == [0.13, -0.13, 2.5, -2.5, 0.33, None]
    got = [r[0] for r in df.select(decimal_ratio(F.col("n") * 10, "d", 0)).collect()]
    assert got == [D(1), D(-1), D(25), D(-25), D(3), None]


def test_mean_money_is_exact(spark):
    # 1.00 and 1.01 average to 1.005, which rounds up; a double average could round down.
    df = spark.createDataFrame([(D("1.00"),), (D("1.01"),)], "a decimal(12,2)")
    assert df.agg(mean_money(F.sum("a"), F.count("a"))).first()[0] == D("1.01")


def test_calendar_parts(spark):
    cal = {r.date: r for r in build_calendar(spark).collect()}
    assert min(cal) == dt.date(2025, 1, 1) and max(cal) == dt.date(2026, 7, 30)
    r = cal[dt.date(2026, 4, 1)]
    assert (r.day_of_week, r.day_name, r.is_weekend, r.quarter, r.week_of_year, r.season) == \
        (2, "Wednesday", False, 2, 14, "Low")
    r = cal[dt.date(2026, 4, 5)]
    assert (r.day_of_week, r.is_weekend, r.week_of_year) == (6, True, 14)
    r = cal[dt.date(2026, 7, 29)]
    assert (r.month_name, r.month_full, r.week_of_year, r.season) == ("Jul", "July", 31, "High")
    assert cal[dt.date(2025, 12, 29)].week_of_year == 1


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _fixture(spark):
    """Made-up bookings: two share a pickup time, one has no channel, one no amount."""
    brands = spark.createDataFrame(
        [(1, "B1", "G1", "P"), (2, "B2", "G1", "P"), (3, "B3", "G2", "P"), (4, "B4", "G2", "P")], BRANDS)
    agencies = spark.createDataFrame([(1, "Direct", False, 0), (2, "Voyalo", True, 15)], AGENCIES)
    cats = spark.createDataFrame([(1, "Mini", D("25.00"), 1.0), (2, "Van", D("70.00"), 1.5)], VEHICLE_CATEGORIES)
    t0 = _ts("2026-01-01 00:00")
    custs = spark.createDataFrame(
        [(1, "Ana", "Ruiz", None, None, True, True, t0), (2, "Bo", "Lee", None, None, False, True, t0),
         (3, "Cy", "Oz", None, None, False, False, t0)], CUSTOMERS)
    rows = [
        (1, 1, 1, 1, 2, "2026-04-01 08:00", 1, "28.25", "activa"),
        (2, 1, 2, 1, 2, "2026-04-01 08:00", 2, "56.50", "activa"),
        (3, 2, 2, 2, None, "2026-04-01 09:15", 1, "79.10", "activa"),
        (4, 2, 3, 1, 1, "2026-04-01 22:45", 3, "84.75", "activa"),
        (5, 1, 3, 2, 2, "2026-04-03 10:00", 1, "79.10", "no_show"),
        (6, 3, 1, 2, 1, "2026-04-30 22:30", 2, "158.20", "completada"),
        (7, 3, 2, 1, 1, "2026-05-01 06:00", 1, "28.25", "cancelada"),
        (8, 3, 3, 1, 1, "2026-05-03 23:45", 2, None, "no_show"),
    ]
    data = [
        (i, b, c, k, a, _ts(p), _ts(p) + dt.timedelta(days=d), d, D(amt) if amt else None, D("25.00"), st,
         False, False, _ts(p) - dt.timedelta(days=3), _ts(p) - dt.timedelta(days=1), None)
        for i, b, c, k, a, p, d, amt, st in rows
    ]
    return spark.createDataFrame(data, RESERVATIONS), brands, custs, cats, agencies


def test_game_plan_ties_and_tags(spark):
    bookings, brands, custs, cats, agencies = _fixture(spark)
    got = [(r.reservation_id, r.letra, r.tipo_vip, r.hora_recogida) for r in
           reports.daily_game_plan(bookings, brands, custs, cats, agencies, as_of=dt.date(2026, 4, 1)).collect()]
    assert got == [(1, 1, "* MAIN VIP*", "08:00"), (2, 2, "* VOYALO*", "08:00"), (3, 1, "* CORPORATE*", "09:15"),
                   (4, 2, "", "22:45")]


def test_game_plan_spreads_a_large_brand_over_tasks(spark):
    bookings, brands, custs, cats, agencies = _fixture(spark)
    one = bookings.where("reservation_id = 1").drop("reservation_id")
    many = spark.range(1, 1_001).withColumnRenamed("id", "reservation_id").crossJoin(one).select(bookings.columns)
    plan = reports.daily_game_plan(many, brands, custs, cats, agencies, as_of=dt.date(2026, 4, 1))
    assert [(r.reservation_id, r.letra) for r in plan.collect()] == [(i, i) for i in range(1, 1_001)]
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"row_number\(\) windowspecdefinition\(_part#\d+, brand_name#", text)


def test_brand_month_rounding_and_nulls(spark):
    bookings, brands, *_ = _fixture(spark)
    got = {(r.brand_name, r.mes): r for r in reports.no_show_by_brand_month(bookings, brands).collect()}
    b1 = got[("B1", "2026-04")]
    assert (b1.total_reservas, b1.no_shows, b1.no_show_pct, b1.avg_ticket) == (3, 1, 33.3, D("54.62"))
    b2 = got[("B2", "2026-04")]
    assert b2.avg_ticket == D("81.93") and b2.perdida_no_show == D("0.00")
    b3 = got[("B3", "2026-05")]
    assert b3.avg_ticket == D("28.25") and b3.perdida_no_show == D("0.00")


def test_agency_commission_rounds_each_part(spark):
    bookings, _, _, _, agencies = _fixture(spark)
    got = {r.agency_name: r for r in reports.agency_profitability(bookings, agencies).collect()}
    v = got["Voyalo"]
    assert (v.reservas, v.revenue_bruto, v.comision, v.revenue_neto, v.no_show_pct) == \
        (3, D("163.85"), D("24.58"), D("139.27"), 33.3)


def test_correlation_is_null_when_a_side_is_constant(spark):
    from fleetlens.plans import dashboard
    from fleetlens.sources.schemas import AGENCIES as AG

    # Made-up bookings: every channel charges the same ticket, so the ticket side is constant.
    agencies = spark.createDataFrame([(1, "A", False, 0), (2, "B", True, 1), (3, "C", True, 2)], AG)
    t = _ts("2026-01-01 10:00")
    rows = [(i, 1, 1, 1, a, t, t, 1, D("10.10"), D("10.00"), "no_show" if i % 2 else "activa", False, False, t, t,
             None) for i, a in enumerate([1, 1, 2, 2, 3, 3, 3])]
    got = dashboard.no_show_vs_ticket(spark.createDataFrame(rows, RESERVATIONS), agencies).collect()
    assert len(got) == 3 and all(r.correlation is None for r in got)
