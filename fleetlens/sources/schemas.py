"""Declared schemas of the raw feeds, the lookup tables and the curated star.

Every read goes through one of these schemas, so a feed whose file types drift
fails loudly instead of silently changing the meaning of a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()

RESERVATIONS = T.StructType(
    [
        T.StructField("reservation_id", T.LongType()),
        T.StructField("brand_id", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("agency_id", T.IntegerType()),
        T.StructField("pickup_datetime", TS),
        T.StructField("return_datetime", TS),
        T.StructField("rental_days", T.IntegerType()),
        T.StructField("total_amount", MONEY),
        T.StructField("daily_rate_applied", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("is_vip", T.BooleanType()),
        T.StructField("is_corporate", T.BooleanType()),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
        T.StructField("special_requests", T.StringType()),
    ]
)

FLIGHTS = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("airline_id", T.IntegerType()),
        T.StructField("flight_number", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("arrival_datetime", TS),
        T.StructField("is_international", T.BooleanType()),
        T.StructField("passengers_estimated", T.IntegerType()),
        T.StructField("passengers_actual", T.IntegerType()),
        T.StructField("gate", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reported_at", TS),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("is_vip", T.BooleanType()),
        T.StructField("is_corporate", T.BooleanType()),
        T.StructField("updated_at", TS),
    ]
)

BRANDS = T.StructType(
    [
        T.StructField("brand_id", T.IntegerType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("brand_group", T.StringType()),
        T.StructField("priority", T.StringType()),
    ]
)

VEHICLE_CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.IntegerType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("daily_rate", MONEY),
        T.StructField("multiplier", T.DoubleType()),
    ]
)

AGENCIES = T.StructType(
    [
        T.StructField("agency_id", T.IntegerType()),
        T.StructField("agency_name", T.StringType()),
        T.StructField("is_online", T.BooleanType()),
        T.StructField("commission_pct", T.IntegerType()),
    ]
)

AIRLINES = T.StructType(
    [
        T.StructField("airline_id", T.IntegerType()),
        T.StructField("airline_code", T.StringType()),
        T.StructField("airline_name", T.StringType()),
    ]
)

FLEET_INVENTORY = T.StructType(
    [
        T.StructField("lot_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("vehicles", T.IntegerType()),
        T.StructField("valid_from", T.DateType()),
    ]
)

CALENDAR = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("month_full", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("season", T.StringType()),
    ]
)

# Feeds: table name -> (schema, key column, version-order column).
FEEDS = {
    "reservations": (RESERVATIONS, "reservation_id", "updated_at"),
    "flights": (FLIGHTS, "flight_id", "reported_at"),
    "customers": (CUSTOMERS, "customer_id", "updated_at"),
}

# Lookup tables: table name -> schema; the first column is the key.
LOOKUPS = {
    "brands": BRANDS,
    "vehicle_categories": VEHICLE_CATEGORIES,
    "agencies": AGENCIES,
    "airlines": AIRLINES,
}

SCHEMAS = {name: spec[0] for name, spec in FEEDS.items()} | dict(LOOKUPS) | {"fleet_inventory": FLEET_INVENTORY, "calendar": CALENDAR}

# Status domains of the two facts, spelled exactly as the feeds send them.
BOOKING_STATUSES = ("activa", "completada", "no_show", "cancelada")
FLIGHT_STATUSES = ("on_time", "delayed", "cancelled")
