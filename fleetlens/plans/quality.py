"""Data-quality counts, price checks, flag refresh and load summaries.

Rule counts over a raw feed are computed in one aggregation pass per feed and
unpivoted with ``inline``, so each feed is scanned once however many rules
there are. Reference checks join the feed to the lookup (broadcast) or to the
distinct keys of a growing dimension (shuffle join, split on skew by
adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numeric import ratio
from fleetlens.operators.joins import attach_row, broadcast_if_small

# Sales tax included in every booking amount.
TAX_RATE = "1.13"


def _rule_rows(table: str, rules: list[tuple[str, Column]]) -> Column:
    return F.inline(
        F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"), c.alias("violations"))
                  for r, c in rules])
    )


def _repeat_count(df: DataFrame, key: str, version: str) -> DataFrame:
    """Rows minus distinct rows, via a 64-bit fingerprint of the whole row next to its key."""
    fp = F.xxhash64(*[F.col(c) for c in df.columns])
    return (
        df.groupBy(key, version, fp.alias("_fp"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("exact_repeat"))
    )


def _untrimmed(c: str) -> Column:
    return F.col(c) != F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def data_quality_report(
    reservations: DataFrame,
    flights: DataFrame,
    customers: DataFrame,
    brands: DataFrame,
    categories: DataFrame,
    agencies: DataFrame,
    airlines: DataFrame,
) -> DataFrame:
    """Violations per feed and rule over raw rows, zero counts included."""
    r = (
        reservations.join(broadcast_if_small(brands.select("brand_id", F.lit(True).alias("_b"))), "brand_id", "left")
        .join(broadcast_if_small(categories.select("category_id", F.lit(True).alias("_c"))), "category_id", "left")
        .join(broadcast_if_small(agencies.select("agency_id", F.lit(True).alias("_a"))), "agency_id", "left")
    )
    r_counts = r.agg(
        F.count_if(F.col("agency_id").isNull()).alias("null_agency"),
        F.count_if(F.col("total_amount").isNull()).alias("null_amount"),
        F.count_if(F.col("is_vip").isNull() | F.col("is_corporate").isNull()).alias("null_flags"),
        F.count_if(F.col("_b").isNull()).alias("unknown_brand"),
        F.count_if(F.col("_c").isNull()).alias("unknown_category"),
        F.count_if(F.col("agency_id").isNotNull() & F.col("_a").isNull()).alias("unknown_agency"),
        F.count_if(F.col("created_at") > F.col("pickup_datetime")).alias("created_after_pickup"),
    )
    # Rows per customer id are counted before meeting the customer table, so the hot
    # pool account crosses the shuffle as one partial count per task, not as its rows.
    per_customer = reservations.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    unknown = per_customer.join(customers.select("customer_id").distinct(), "customer_id", "left_anti").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("unknown_customer")
    )
    r_counts = attach_row(r_counts, unknown)
    r_rep = _repeat_count(reservations, "reservation_id", "updated_at")
    r_rules = ["exact_repeat", "null_agency", "null_amount", "null_flags", "unknown_brand", "unknown_category",
               "unknown_agency", "unknown_customer", "created_after_pickup"]

    f = flights.join(broadcast_if_small(airlines.select("airline_id", F.lit(True).alias("_l"))), "airline_id", "left")
    f_counts = f.agg(
        F.count_if(F.col("passengers_actual").isNull()).alias("null_passengers_actual"),
        F.count_if(F.col("gate").isNull()).alias("null_gate"),
        F.count_if(F.col("_l").isNull()).alias("unknown_airline"),
    )
    f_rep = _repeat_count(flights, "flight_id", "reported_at")

    c_counts = customers.agg(
        F.count_if(F.col("email").isNull()).alias("null_email"),
        F.count_if(F.col("phone").isNull()).alias("null_phone"),
        F.count_if(_untrimmed("first_name") | _untrimmed("last_name")).alias("untrimmed_name"),
    )
    c_rep = _repeat_count(customers, "customer_id", "updated_at")

    def rows(table: str, counts: DataFrame, rep: DataFrame, rules: list[str]) -> DataFrame:
        # Both sides are single-row aggregates; stacking them keeps the union one row per rule.
        wide = counts.select(*[F.col(c) for c in counts.columns], F.lit(None).cast("long").alias("exact_repeat"))
        rep_wide = rep.select(*[F.lit(None).cast("long").alias(c) for c in counts.columns], "exact_repeat")
        one = wide.unionByName(rep_wide).agg(*[F.max(c).alias(c) for c in counts.columns + ["exact_repeat"]])
        return one.select(_rule_rows(table, [(name, F.col(name).cast("long")) for name in rules]))

    return (
        rows("reservations", r_counts, r_rep, r_rules)
        .unionByName(rows("flights", f_counts, f_rep,
                          ["exact_repeat", "null_passengers_actual", "null_gate", "unknown_airline"]))
        .unionByName(rows("customers", c_counts, c_rep, ["exact_repeat", "null_email", "null_phone", "untrimmed_name"]))
    )


def expected_amount(rate: Column, days: Column) -> Column:
    """Daily rate x days x tax factor, rounded half up to cents."""
    return F.round(rate * days.cast("decimal(10,0)") * F.lit(TAX_RATE).cast("decimal(4,2)"), 2).cast("decimal(12,2)")


def price_reservations(bookings: DataFrame, categories: DataFrame) -> DataFrame:
    """Set each booking's daily rate from its category and its amount to rate x days x tax."""
    rates = broadcast_if_small(categories.select("category_id", F.col("daily_rate").alias("_rate")))
    priced = bookings.join(rates, "category_id", "left")
    return priced.withColumn("daily_rate_applied", F.col("_rate").cast("decimal(12,2)")).withColumn(
        "total_amount", expected_amount(F.col("_rate"), F.col("rental_days"))
    ).drop("_rate").select(*bookings.columns)


def price_check_reservations(bookings: DataFrame, categories: DataFrame) -> DataFrame:
    """Current bookings whose amount is missing or differs from rate x days x 1.13."""
    priced = bookings.select("reservation_id", "category_id", "rental_days", "total_amount").join(
        broadcast_if_small(categories.select("category_id", "daily_rate")), "category_id", "left"
    )
    exp = expected_amount(F.col("daily_rate"), F.col("rental_days"))
    out = priced.select(
        "reservation_id", "category_id", "rental_days", "total_amount", exp.alias("expected_amount"),
        (F.col("total_amount") - exp).cast("decimal(13,2)").alias("difference"),
    )
    return out.filter(
        F.col("total_amount").isNull() | F.col("expected_amount").isNull()
        | (F.col("total_amount") != F.col("expected_amount"))
    )


def refresh_customer_flags(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Each current booking with its customer's current flags, its own flags and whether they differ."""
    flags = customers.select("customer_id", "is_vip", "is_corporate")
    own = bookings.select(
        "reservation_id", "customer_id",
        F.col("is_vip").alias("old_is_vip"), F.col("is_corporate").alias("old_is_corporate"),
    )
    j = own.join(flags, "customer_id", "left")
    changed = ~(F.col("is_vip").eqNullSafe(F.col("old_is_vip")) & F.col("is_corporate").eqNullSafe(F.col("old_is_corporate")))
    return j.select("reservation_id", "customer_id", "is_vip", "is_corporate", "old_is_vip", "old_is_corporate",
                    changed.alias("changed"))


def load_summary(
    bookings: DataFrame,
    flights: DataFrame,
    customers: DataFrame,
    lookups: dict[str, DataFrame],
) -> DataFrame:
    """Row counts of every curated table, with the bookings' no-show count and rate."""
    b = bookings.agg(
        F.lit("reservations").alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == "no_show").alias("no_shows"),
    ).select("table_name", "rows", "no_shows", ratio(F.col("no_shows") * 100, "rows", 2).alias("no_show_pct"))
    parts = [b]
    for name, df in [("flights", flights), ("customers", customers), *lookups.items()]:
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows",
                F.lit(None).cast("long").alias("no_shows"), F.lit(None).cast("double").alias("no_show_pct"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
