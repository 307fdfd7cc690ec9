"""Approximate aggregates against exact answers computed by brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators.latest import current_bookings
from fleetlens.plans.approximate import approx_top_customers
from fleetlens.sources.tables import Sources


@pytest.fixture(scope="module")
def bookings(spark, odd_dir):
    return current_bookings(Sources(spark, odd_dir).reservations).cache()


def test_unique_customers_within_five_percent(spark, odd_dir, bookings):
    exact = {r.mes: r.n for r in bookings.groupBy(F.date_format("pickup_datetime", "yyyy-MM").alias("mes"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {r.mes: r.approx_customers for r in jobs.approx_unique_customers_by_month(spark, odd_dir).collect()}
    assert set(exact) == set(approx)
    for mes, n in exact.items():
        assert abs(approx[mes] - n) <= 0.05 * n


def test_percentiles_are_amounts_near_the_rank(spark, odd_dir, bookings):
    brands = Sources(spark, odd_dir).brands
    amounts = {}
    for r in bookings.filter(F.col("total_amount").isNotNull()).join(brands, "brand_id").select(
            "brand_name", "total_amount").collect():
        amounts.setdefault(r.brand_name, []).append(float(r.total_amount))
    got = {r.brand_name: r for r in jobs.approx_ticket_percentiles_by_brand(spark, odd_dir).collect()}
    assert set(got) == set(amounts)
    for brand, values in amounts.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[brand], col)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, f"{brand} {col} is not one of the amounts"
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_top_customers_bounds(spark, odd_dir, bookings):
    exact = {r.customer_id: r.n for r in bookings.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = {r.customer_id: r.approx_bookings for r in jobs.approx_top_customers(spark, odd_dir).collect()}
    for cid, n in exact.items():
        if n >= 0.01 * total:
            assert cid in got
        if n < 0.005 * total:
            assert cid not in got
    for cid, est in got.items():
        assert abs(est - exact[cid]) <= 0.001 * total


def test_top_customers_among_more_than_are_tracked(spark):
    # Made-up skewed customers: customer 0 is hot, the rest are spread thin.
    df = spark.range(20000).select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 997).alias("customer_id"))
    exact = {r.customer_id: r.n for r in df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.customer_id: r.approx_bookings for r in approx_top_customers(df.repartition(7), 0.05, tracked=500).collect()}
    assert set(got) == {0}
    assert abs(got[0] - exact[0]) <= 20000 / 51
    assert approx_top_customers(df.limit(0)).count() == 0
