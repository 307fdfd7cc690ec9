"""Customer-level analytics over current bookings and the customer dimension.

The booking feed is heavily skewed by customer: one corporate pool account
holds about a tenth of all rows. Everything grouped by customer is therefore
a partial (map-side) aggregation, so the hot account reaches its reducer as a
handful of partial rows; nothing collects a customer's bookings into one task.
Pairwise checks never pair all bookings of a customer: they join on
(customer, day) buckets so only bookings that share a day meet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numeric import pct
from fleetlens.operators.graph import connected_components
from fleetlens.operators.ranking import count_worse, quintile_score

NO_SHOW = "no_show"

# Scoring date of the loyalty scores.
RFM_AS_OF = dt.date(2026, 7, 1)
# No-shows from which a customer is listed for deposit rules.
MIN_NO_SHOWS = 3
# Digits of a phone number that identify it across formats.
PHONE_DIGITS = 8


def customer_value_summary(bookings: DataFrame) -> DataFrame:
    """One profile row per customer id that has current bookings."""
    return bookings.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("status") == "completada").alias("completed"),
        F.count_if(F.col("status") == NO_SHOW).alias("no_shows"),
        F.count_if(F.col("status") == "cancelada").alias("cancelled"),
        F.sum("total_amount").alias("revenue"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
        F.count_distinct("brand_id").alias("brands"),
    )


def repeat_no_show_customers(bookings: DataFrame, min_no_shows: int = MIN_NO_SHOWS) -> DataFrame:
    """Customers with at least ``min_no_shows`` no-show bookings."""
    agg = bookings.groupBy("customer_id").agg(
        F.count_if(F.col("status") == NO_SHOW).alias("no_shows"),
        F.count(F.lit(1)).alias("bookings"),
        F.max(F.when(F.col("status") == NO_SHOW, F.col("pickup_datetime"))).alias("last_no_show"),
    )
    return agg.filter(F.col("no_shows") >= min_no_shows).select(
        "customer_id", "no_shows", "bookings", pct("no_shows", "bookings").alias("no_show_pct"), "last_no_show"
    )


def customer_rfm_scores(bookings: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 of customers with completed bookings.

    Each score ranks a customer against all others (1 + the number strictly
    worse) with the distributed rank of :mod:`fleetlens.operators.ranking`.
    """
    per_customer = (
        bookings.filter(F.col("status") == "completada")
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max(F.to_date("pickup_datetime"))).alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("monetary"),
        )
    )
    scored = count_worse(per_customer, "recency_days", worse="larger", out="_r_worse")
    scored = count_worse(scored, "frequency", worse="smaller", out="_f_worse")
    scored = count_worse(scored, "monetary", worse="smaller", out="_m_worse")
    return scored.select(
        "customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        quintile_score("_r_worse", "_r_worse_population").alias("r_score"),
        quintile_score("_f_worse", "_f_worse_population").alias("f_score"),
        quintile_score("_m_worse", "_m_worse_population").alias("m_score"),
    )


def duplicate_booking_candidates(bookings: DataFrame) -> DataFrame:
    """Groups of two or more non-cancelled bookings with the same customer, brand, category and pickup."""
    keys = ["customer_id", "brand_id", "category_id", "pickup_datetime"]
    agg = (
        bookings.filter(F.col("status") != "cancelada")
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_set("reservation_id")).alias("reservation_ids"))
    )
    return agg.select(*keys, F.size("reservation_ids").cast("long").alias("reservations"), "reservation_ids").filter(
        F.col("reservations") >= 2
    )


def customer_booking_overlaps(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Pairs of overlapping active/completed rentals of the same private customer.

    Each rental is spread over the calendar days it touches (at most the rental
    length plus one) and bookings meet on (customer_id, day). A pair is emitted
    on the day its overlap starts only, so each pair appears once without a
    deduplicating shuffle.
    """
    private = customers.filter(F.col("is_corporate") == F.lit(False)).select("customer_id")
    live = bookings.filter(F.col("status").isin("activa", "completada")).select(
        "customer_id", "reservation_id", "pickup_datetime", "return_datetime"
    )
    live = live.join(private, "customer_id", "left_semi")
    lo = F.to_date(F.least("pickup_datetime", "return_datetime"))
    hi = F.to_date(F.greatest("pickup_datetime", "return_datetime"))
    spread = live.withColumn("day", F.explode(F.sequence(lo, hi)))
    a = spread.select(
        "customer_id", "day",
        F.col("reservation_id").alias("reservation_id_a"),
        F.col("pickup_datetime").alias("pa"), F.col("return_datetime").alias("ra"),
    )
    b = spread.select(
        "customer_id", "day",
        F.col("reservation_id").alias("reservation_id_b"),
        F.col("pickup_datetime").alias("pb"), F.col("return_datetime").alias("rb"),
    )
    pairs = a.join(b, ["customer_id", "day"]).filter(
        (F.col("reservation_id_a") < F.col("reservation_id_b"))
        & (F.col("pa") < F.col("rb"))
        & (F.col("pb") < F.col("ra"))
    )
    start = F.greatest("pa", "pb")
    return pairs.filter(F.col("day") == F.to_date(start)).select(
        "customer_id", "reservation_id_a", "reservation_id_b",
        start.alias("overlap_start"), F.least("ra", "rb").alias("overlap_end"),
    )


def normalized_email(col: str = "email"):
    """Email trimmed of surrounding white space and lower-cased; null when empty."""
    e = F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
    return F.when(F.length(e) > 0, e)


def normalized_phone(col: str = "phone", digits: int = PHONE_DIGITS):
    """The last ``digits`` digits of a phone number; null when it has fewer."""
    d = F.regexp_replace(F.col(col), r"[^0-9]", "")
    return F.when(F.length(d) >= digits, F.substring(d, -digits, digits))


def customer_identity_resolution(customers: DataFrame) -> DataFrame:
    """Link current customer ids that share a normalized email or phone, transitively."""
    ids = customers.select(F.col("customer_id").alias("id"))
    keys = customers.select(
        F.col("customer_id").alias("id"),
        F.array(
            F.when(normalized_email().isNotNull(), F.concat(F.lit("e:"), normalized_email())),
            F.when(normalized_phone().isNotNull(), F.concat(F.lit("p:"), normalized_phone())),
        ).alias("keys"),
    )
    edges = keys.select("id", F.explode("keys").alias("key")).filter(F.col("key").isNotNull())
    comp = connected_components(ids, edges, entity="id", key="key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("customer_id"), F.col("component").alias("person_id"), "group_size"
    )
