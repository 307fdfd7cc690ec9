"""Operational views: fleet on rent, booking lead times and late feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.dates import day_start, days_between_ts, month_label, whole_days_between
from fleetlens.functions.numeric import pct
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.timeline import running_totals

# Days after the end of the pickup (or arrival) day within which a feed row is on time.
BOOKING_ALLOWANCE_DAYS = 10
FLIGHT_ALLOWANCE_DAYS = 2


def fleet_on_rent_daily(bookings: DataFrame, categories: DataFrame) -> DataFrame:
    """Vehicles on rent per day and category, with that day's pickups and returns.

    A booking is on rent on day d when it is picked up before d + 1 and returned
    after d 00:00. Each booking expands to the days it spans (bounded by the
    rental length), then one partial aggregation counts per (day, category).
    """
    live = bookings.filter(F.col("status").isin("activa", "completada")).select(
        "category_id", "pickup_datetime", "return_datetime"
    )
    first = F.to_date("pickup_datetime")
    # Last day d with return_datetime > d 00:00.
    last = F.to_date(F.col("return_datetime") - F.expr("INTERVAL 1 MICROSECOND"))
    days = live.withColumn("date", F.explode(F.when(last >= first, F.sequence(first, last))))
    agg = days.groupBy("date", "category_id").agg(
        F.count(F.lit(1)).alias("on_rent"),
        F.count_if(F.to_date("pickup_datetime") == F.col("date")).alias("pickups"),
        F.count_if(F.to_date("return_datetime") == F.col("date")).alias("returns"),
    )
    names = broadcast_if_small(categories.select("category_id", "category_name"))
    return agg.join(names, "category_id", "left").select(
        "date", "category_id", "category_name", "on_rent", "pickups", "returns"
    )


def booking_lead_time_profile(bookings: DataFrame) -> DataFrame:
    """Bookings and no-show rate per channel and whole days booked ahead (-1: booked after pickup)."""
    lead = whole_days_between("pickup_datetime", "created_at")
    lead = F.when(F.col("created_at") > F.col("pickup_datetime"), F.lit(-1)).otherwise(lead)
    agg = bookings.groupBy("agency_id", lead.alias("lead_days")).agg(
        F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("status") == "no_show").alias("no_shows")
    )
    return agg.select("agency_id", "lead_days", "bookings", "no_shows", pct("no_shows", "bookings").alias("no_show_pct"))


def no_shows_after_delays(bookings: DataFrame, flights: DataFrame, hours: float = 3, target: float = 20) -> DataFrame:
    """No-show rate per hour of pickup, by how the flights of the ``hours`` before it arrived.

    Flights before a pickup are those that had arrived by then less those that had arrived when the
    span began. Both come from one running total over arrival times, so bookings and flights never
    meet as pairs, and pickups at the same time are looked up once.
    """
    span = F.make_dt_interval(mins=F.lit(round(hours * 60)))
    pickups = bookings.groupBy(F.col("pickup_datetime").alias("pickup")).agg(
        F.count("*").alias("bookings"), F.count_if(F.col("status") == "no_show").alias("no_shows")
    )
    arrived = flights.select(F.col("arrival_datetime").alias("time"), F.lit(1).alias("landed"), (F.col("status") == "delayed").cast("int").alias("delayed"))
    ends = pickups.select("pickup", F.inline(F.array(
        F.struct(F.col("pickup").alias("time"), F.lit(1).alias("sign")), F.struct((F.col("pickup") - span).alias("time"), F.lit(-1).alias("sign"))
    )))
    asked = ends.select("time", F.lit(0).alias("landed"), F.lit(0).alias("delayed"))
    totals = running_totals(arrived.unionByName(asked), [], "time", ["landed", "delayed"])
    before = ends.join(totals, "time").groupBy("pickup").agg(*[F.sum(F.col("sign") * F.col(c)).alias(c) for c in ("landed", "delayed")])
    kind = F.when(F.col("landed") == 0, "none").when(F.col("delayed") * 100 >= F.col("landed") * F.lit(target), "delayed").otherwise("normal")
    return (
        pickups.join(before, "pickup")
        .groupBy(F.hour("pickup").alias("hour"), kind.alias("arrivals"))
        .agg(F.sum("bookings").alias("bookings"), F.sum("no_shows").alias("no_shows"))
        .withColumn("no_show_pct", pct("no_shows", "bookings"))
    )


def _late(df: DataFrame, feed: str, key: str, event_ts: str, sent_ts: str, allowance_days: int) -> DataFrame:
    deadline = day_start(F.date_add(F.to_date(event_ts), 1 + allowance_days))
    return (
        df.filter(F.col(sent_ts) > deadline)
        .groupBy(month_label(event_ts).alias("mes"))
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.count_distinct(key).alias("late_keys"),
            F.max(days_between_ts(sent_ts, event_ts)).alias("max_delay_days"),
        )
        .select(F.lit(feed).alias("feed"), "mes", "late_rows", "late_keys", "max_delay_days")
    )


def late_row_report(
    reservations: DataFrame,
    flights: DataFrame,
    booking_allowance: int = BOOKING_ALLOWANCE_DAYS,
    flight_allowance: int = FLIGHT_ALLOWANCE_DAYS,
) -> DataFrame:
    """Raw feed rows sent after their day plus an allowance, per feed and month."""
    return _late(reservations, "reservations", "reservation_id", "pickup_datetime", "updated_at", booking_allowance).unionByName(
        _late(flights, "flights", "flight_id", "arrival_datetime", "reported_at", flight_allowance)
    )
