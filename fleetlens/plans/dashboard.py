"""Tables behind the dashboard's visuals, one function per visual.

Inputs are current bookings / current flights and lookup tables. Shares of a
whole are computed with a window over already-aggregated rows, whose count is
bounded by a lookup table (brands, agencies, airlines) or by the months of the
data, never by fact volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.dates import hour_start, month_label, week_start
from fleetlens.functions.numeric import pct, share
from fleetlens.operators.joins import broadcast_if_small

NO_SHOW = "no_show"

# Default no-show target, in percent of bookings.
NO_SHOW_TARGET = 10.0


def _no_show_count():
    return F.count_if(F.col("status") == F.lit(NO_SHOW)).alias("no_shows")


def _with_brand(bookings: DataFrame, brands: DataFrame, *cols: str) -> DataFrame:
    return bookings.join(broadcast_if_small(brands.select("brand_id", *cols)), "brand_id")


def _with_agency(bookings: DataFrame, agencies: DataFrame, *cols: str, how: str = "inner") -> DataFrame:
    return bookings.join(broadcast_if_small(agencies.select("agency_id", *cols)), "agency_id", how)


def kpi_cards(bookings: DataFrame) -> DataFrame:
    """Revenue, bookings, no-show % and mean ticket over all bookings, in one row."""
    agg = bookings.agg(
        F.sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("bookings"),
        _no_show_count(),
        F.count("total_amount").alias("amount_n"),
    )
    return agg.select(
        "revenue",
        "bookings",
        F.coalesce(pct("no_shows", "bookings"), F.lit(0.0)).alias("no_show_pct"),
        F.try_divide(F.col("revenue").cast("double"), F.col("amount_n").cast("double")).alias("avg_ticket"),
    )


def revenue_trend(bookings: DataFrame) -> DataFrame:
    """Revenue per pickup day."""
    return bookings.groupBy(F.to_date("pickup_datetime").alias("date")).agg(
        F.sum("total_amount").alias("revenue")
    )


def no_show_daily(bookings: DataFrame, target: float = NO_SHOW_TARGET) -> DataFrame:
    """No-show rate per pickup day, with the constant target line."""
    agg = bookings.groupBy(F.to_date("pickup_datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("bookings"), _no_show_count()
    )
    rate = pct("no_shows", "bookings")
    return agg.select(
        "date", "bookings", "no_shows", rate.alias("no_show_pct"),
        F.lit(float(target)).alias("target"), (rate > F.lit(float(target))).alias("above_target"),
    )


def brand_mix(bookings: DataFrame, brands: DataFrame) -> DataFrame:
    """Bookings per brand and each brand's share of all bookings with a known brand."""
    agg = _with_brand(bookings, brands, "brand_name").groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("bookings")
    )
    total = F.sum("bookings").over(Window.partitionBy())
    return agg.select("brand_name", "bookings", share(F.col("bookings"), total).alias("share"))


def hourly_volume(bookings: DataFrame) -> DataFrame:
    """Bookings per pickup hour, all statuses."""
    return bookings.groupBy(F.hour("pickup_datetime").alias("hour")).agg(F.count(F.lit(1)).alias("bookings"))


def hourly_heatmap(bookings: DataFrame) -> DataFrame:
    """Bookings per weekday (Monday 0) and pickup hour."""
    return bookings.groupBy(
        F.weekday(F.to_date("pickup_datetime")).alias("day_of_week"), F.hour("pickup_datetime").alias("hour")
    ).agg(F.count(F.lit(1)).alias("bookings"))


def vehicle_mix(bookings: DataFrame, categories: DataFrame, brands: DataFrame) -> DataFrame:
    """Bookings per vehicle category and brand."""
    return (
        _with_brand(bookings, brands, "brand_name")
        .join(broadcast_if_small(categories.select("category_id", "category_name")), "category_id")
        .groupBy("category_name", "brand_name")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )


def agency_revenue(bookings: DataFrame, agencies: DataFrame) -> DataFrame:
    """Gross revenue per sales channel."""
    return _with_agency(bookings, agencies, "agency_name").groupBy("agency_name").agg(
        F.sum("total_amount").alias("revenue")
    )


def _no_show_rate_by(df: DataFrame, *keys) -> DataFrame:
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("bookings"), _no_show_count())
    return agg.withColumn("no_show_pct", pct("no_shows", "bookings"))


def no_show_weekly(bookings: DataFrame) -> DataFrame:
    """No-show rate per week, keyed by the week's Monday."""
    return _no_show_rate_by(bookings, week_start("pickup_datetime").alias("week_start"))


def no_show_by_brand(bookings: DataFrame, brands: DataFrame) -> DataFrame:
    return _no_show_rate_by(_with_brand(bookings, brands, "brand_name"), "brand_name")


def no_show_by_agency(bookings: DataFrame, agencies: DataFrame) -> DataFrame:
    return _no_show_rate_by(_with_agency(bookings, agencies, "agency_name"), "agency_name")


def loss_impact(bookings: DataFrame) -> DataFrame:
    """Number of no-shows and the amount they would have paid, in one row."""
    return bookings.agg(
        _no_show_count(),
        F.sum(F.when(F.col("status") == F.lit(NO_SHOW), F.col("total_amount"))).alias("loss"),
    )


def no_show_vs_ticket(bookings: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per channel: no-show % and mean ticket, plus their Pearson correlation across channels.

    The correlation is population covariance over the product of population
    standard deviations, null (not an error) when a side is constant or there is
    a single point.
    """
    agg = _with_agency(bookings, agencies, "agency_name").groupBy("agency_name").agg(
        F.count(F.lit(1)).alias("bookings"),
        _no_show_count(),
        F.sum("total_amount").alias("amount_sum"),
        F.count("total_amount").alias("amount_n"),
    )
    points = agg.select(
        "agency_name",
        pct("no_shows", "bookings").alias("no_show_pct"),
        F.try_divide(F.col("amount_sum").cast("double"), F.col("amount_n").cast("double")).alias("avg_ticket"),
    )
    both = F.col("avg_ticket").isNotNull() & F.col("no_show_pct").isNotNull()
    x = F.when(both, F.col("no_show_pct"))
    y = F.when(both, F.col("avg_ticket"))
    w = Window.partitionBy()
    sx, sy = F.stddev_pop(x).over(w), F.stddev_pop(y).over(w)
    corr = F.try_divide(F.covar_pop(x, y).over(w), sx * sy)
    n = F.count(x).over(w)
    # A side whose spread is only rounding noise counts as constant.
    flat = (sx <= F.abs(F.avg(x).over(w)) * 1e-12) | (sy <= F.abs(F.avg(y).over(w)) * 1e-12)
    return points.select(
        "agency_name", "no_show_pct", "avg_ticket",
        F.when((n >= 2) & corr.isNotNull() & ~flat, corr).alias("correlation"),
    )


def brand_share_in_group(bookings: DataFrame, brands: DataFrame) -> DataFrame:
    """Each brand's share of its group's bookings."""
    agg = _with_brand(bookings, brands, "brand_group", "brand_name").groupBy("brand_group", "brand_name").agg(
        F.count(F.lit(1)).alias("bookings")
    )
    total = F.sum("bookings").over(Window.partitionBy("brand_group"))
    return agg.select("brand_group", "brand_name", "bookings", share(F.col("bookings"), total).alias("share"))


def international_share(flights: DataFrame) -> DataFrame:
    """International and domestic arrivals and their shares of all arrivals."""
    agg = flights.groupBy("is_international").agg(F.count(F.lit(1)).alias("flights"))
    total = F.sum("flights").over(Window.partitionBy())
    return agg.select("is_international", "flights", share(F.col("flights"), total).alias("share"))


def delay_by_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Delay rate per airline."""
    agg = (
        flights.join(broadcast_if_small(airlines.select("airline_id", "airline_name")), "airline_id")
        .groupBy("airline_name")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("status") == "delayed").alias("delayed"))
    )
    return agg.withColumn("delay_pct", pct("delayed", "flights"))


def passenger_volume(flights: DataFrame) -> DataFrame:
    """Estimated and actual passengers per arrival day."""
    return flights.groupBy(F.to_date("arrival_datetime").alias("date")).agg(
        F.sum(F.col("passengers_estimated").cast("long")).alias("estimated"),
        F.sum(F.col("passengers_actual").cast("long")).alias("actual"),
    )


def channel_mix_by_month(bookings: DataFrame, agencies: DataFrame) -> DataFrame:
    """Each channel's share of a month's bookings; no or unknown channel forms one null row."""
    agg = (
        _with_agency(bookings, agencies, "agency_name", how="left")
        .groupBy(month_label("pickup_datetime").alias("mes"), "agency_name")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )
    total = F.sum("bookings").over(Window.partitionBy("mes"))
    return agg.select("mes", "agency_name", "bookings", share(F.col("bookings"), total).alias("share"))


def airline_on_time_ranking(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Airlines ranked by on-time rate within each arrival month, best first; ties share a rank."""
    agg = (
        flights.join(broadcast_if_small(airlines.select("airline_id", "airline_name")), "airline_id")
        .groupBy(month_label("arrival_datetime").alias("mes"), "airline_name")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("status") == "on_time").alias("on_time"))
    )
    rated = agg.select("mes", "airline_name", "flights", pct("on_time", "flights").alias("on_time_pct"))
    w = Window.partitionBy("mes").orderBy(F.col("on_time_pct").desc())
    return rated.withColumn("ranking", F.rank().over(w).cast("int"))


def flight_delay_by_origin(flights: DataFrame) -> DataFrame:
    """Delay rate and passengers per origin airport and arrival hour."""
    agg = flights.groupBy("origin", F.hour("arrival_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("status") == "delayed").alias("delayed"),
        F.sum(F.col("passengers_actual").cast("long")).alias("passengers"),
    )
    return agg.select("origin", "hour", "flights", "delayed", pct("delayed", "flights").alias("delay_pct"),
                      "passengers")


def arrivals_vs_pickups_hourly(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Non-cancelled arrivals and passengers next to active/completed pickups, per clock hour.

    Both facts are first reduced to one row per hour, then stacked and summed:
    one small shuffle instead of a full outer join of the facts.
    """
    arrivals = (
        flights.filter(F.col("status") != F.lit("cancelled"))
        .groupBy(hour_start("arrival_datetime").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.coalesce(F.sum(F.col("passengers_actual").cast("long")), F.lit(0).cast("long")).alias("passengers"),
        )
        .withColumn("pickups", F.lit(0).cast("long"))
    )
    pickups = (
        bookings.filter(F.col("status").isin("activa", "completada"))
        .groupBy(hour_start("pickup_datetime").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("pickups"))
        .select("hour_start", F.lit(0).cast("long").alias("arrivals"), F.lit(0).cast("long").alias("passengers"),
                "pickups")
    )
    return arrivals.unionByName(pickups).groupBy("hour_start").agg(
        F.sum("arrivals").alias("arrivals"), F.sum("passengers").alias("passengers"), F.sum("pickups").alias("pickups")
    )


def no_show_by_customer_type(bookings: DataFrame) -> DataFrame:
    """No-show rate and revenue by the customer type flagged on each booking."""
    ctype = (
        F.when(F.col("is_vip"), F.lit("VIP"))
        .when(F.col("is_corporate"), F.lit("CORPORATE"))
        .when(F.col("is_vip").isNull() | F.col("is_corporate").isNull(), F.lit("UNKNOWN"))
        .otherwise(F.lit("OTHER"))
    )
    agg = bookings.groupBy(ctype.alias("customer_type")).agg(
        F.count(F.lit(1)).alias("bookings"), _no_show_count(), F.sum("total_amount").alias("revenue")
    )
    return agg.select("customer_type", "bookings", "no_shows", pct("no_shows", "bookings").alias("no_show_pct"),
                      "revenue")
