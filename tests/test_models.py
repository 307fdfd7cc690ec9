"""Predictive jobs measured on held-out data: ranking quality, calibration and forecast error."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators.latest import current_bookings, current_flights
from fleetlens.sources.tables import Sources


@pytest.fixture(scope="module")
def src(spark, odd_dir):
    return Sources(spark, odd_dir)


def test_no_show_scores(spark, odd_dir, src):
    b = current_bookings(src.reservations)
    scored = jobs.no_show_risk_scores(spark, odd_dir)
    assert scored.count() == b.filter(F.col("pickup_datetime") >= F.lit(dt.datetime(2026, 3, 1))).count()
    evaluated = scored.join(b.select("reservation_id", "status"), "reservation_id").filter(
        F.col("status").isin("completada", "no_show")).withColumn("label", (F.col("status") == "no_show").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="no_show_probability", labelCol="label").evaluate(evaluated)
    row = evaluated.agg(F.avg("no_show_probability").alias("p"), F.avg("label").alias("y"),
                     F.min("no_show_probability").alias("lo"), F.max("no_show_probability").alias("hi")).first()
    assert auc >= 0.6
    assert abs(row.p - row.y) <= 0.03
    assert 0 <= row.lo and row.hi <= 1


def test_delay_scores(spark, odd_dir, src):
    f = current_flights(src.flights)
    evaluated = jobs.flight_delay_risk(spark, odd_dir).join(f.select("flight_id", "status"), "flight_id").filter(
        F.col("status").isin("on_time", "delayed")).withColumn("label", (F.col("status") == "delayed").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="delay_probability", labelCol="label").evaluate(evaluated)
    row = evaluated.agg(F.avg("delay_probability").alias("p"), F.avg("label").alias("y")).first()
    assert auc >= 0.58
    assert abs(row.p - row.y) <= 0.03


def test_forecast_rows_and_error(spark, odd_dir, src):
    fc = jobs.daily_pickup_forecast(spark, odd_dir)
    rows = fc.collect()
    assert [r.date for r in rows] == [dt.date(2026, 6, 1) + dt.timedelta(days=i) for i in range(30)]
    assert all(r.forecast >= 0 for r in rows)
    actual = current_bookings(src.reservations).groupBy(F.to_date("pickup_datetime").alias("date")).count()
    mape = fc.join(actual, "date").agg(F.avg(F.abs(F.col("forecast") - F.col("count")) / F.col("count"))).first()[0]
    assert mape <= 0.25


def test_segments_cover_every_booking_customer(spark, odd_dir, src):
    seg = jobs.customer_segments(spark, odd_dir)
    n = current_bookings(src.reservations).select("customer_id").distinct().count()
    assert seg.count() == n
    assert seg.select("segment").distinct().count() >= 2
