"""Approximate aggregates that stay cheap at any scale.

Distinct customers use HyperLogLog++ (``approx_count_distinct``), whose
per-group state is a fixed few kilobytes; percentiles use Spark's
Greenwald-Khanna summaries (``percentile_approx``), whose rank error is at most
1/accuracy of the group; frequent customers use frequent-item sketches
(``approx_top_k``), whose error shrinks with the number of items they track. All three merge partial states map-side,
so a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.dates import month_label
from fleetlens.operators.joins import broadcast_if_small

# Relative standard deviation of the distinct-count sketch (5% tolerance is 5 standard deviations).
DISTINCT_RSD = 0.01
# Rank accuracy of the percentile summaries: rank error at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = (0.5, 0.9, 0.99)
# Share of bookings that makes a customer frequent, and how many the sketch tracks.
TOP_SHARE = 0.01
TOP_TRACKED = 10_000


def approx_unique_customers_by_month(bookings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return bookings.groupBy(month_label("pickup_datetime").alias("mes")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_ticket_percentiles_by_brand(bookings: DataFrame, brands: DataFrame,
                                       accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx(F.col("total_amount"), list(PERCENTILES), accuracy)
    agg = (
        bookings.filter(F.col("total_amount").isNotNull())
        .join(broadcast_if_small(brands.select("brand_id", "brand_name")), "brand_id")
        .groupBy("brand_name")
        .agg(q.alias("q"))
    )
    return agg.select(
        "brand_name",
        *[F.col("q")[i].cast("double").alias(f"p{int(round(p * 100))}") for i, p in enumerate(PERCENTILES)],
    )


def approx_top_customers(bookings: DataFrame, share: float = TOP_SHARE, tracked: int = TOP_TRACKED) -> DataFrame:
    """Customers with at least ``share`` of all bookings; no more than ``1 / share`` can have that many."""
    sketch = F.expr(f"approx_top_k(customer_id, {int(1 / share) + 1}, {tracked}) FILTER (WHERE customer_id IS NOT NULL)")
    top = bookings.agg(F.count(F.lit(1)).alias("total"), sketch.alias("top")).select("total", F.inline("top"))
    return top.filter(F.col("count") >= F.col("total") * share).select(
        F.col("item").alias("customer_id"), F.col("count").cast("double").alias("approx_bookings")
    )
