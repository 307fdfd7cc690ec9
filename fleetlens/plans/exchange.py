"""CSV files for desktop BI tools: the star schema written for them, and read back from them.

Files are UTF-8 with a header line, commas, True and False, and times as ``yyyy-MM-dd HH:mm:ss``
with the fraction of a second where there is one. A null is an empty field and an empty text is
``""``, so reading gives exactly what was written.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.calendar import build_calendar
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.latest import current_bookings, current_customers, current_flights
from fleetlens.sources import store
from fleetlens.sources.schemas import CALENDAR, LOOKUPS, SCHEMAS
from fleetlens.sources.tables import Sources

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Spark trims text by default; names and emails must keep their spaces.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
STAR_SCHEMAS = {
    "fact_reservations": SCHEMAS["reservations"],
    "fact_flights": SCHEMAS["flights"],
    "dim_customers": SCHEMAS["customers"],
    "dim_brands": LOOKUPS["brands"],
    "dim_vehicle_categories": LOOKUPS["vehicle_categories"],
    "dim_agencies": LOOKUPS["agencies"],
    "dim_airlines": LOOKUPS["airlines"],
    "dim_calendar": CALENDAR,
}
#: What an empty field is read as before it becomes null: a code point that Unicode keeps out of texts, so no text equals it.
NULL_MARK = "\uffff"
#: Names that columns have in files from elsewhere.
OTHER_NAMES = {"group": "brand_group"}


def _as_text(field: T.StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, T.BooleanType):
        return F.when(column, "True").when(~column, "False").alias(field.name)
    # A time as text has as many decimals as it needs.
    return column.cast("string").alias(field.name)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as a new folder of CSV files."""
    df.select(*map(_as_text, df.schema)).write.options(**CSV_OPTIONS, nullValue="", emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, other_names: dict[str, str] | None = None) -> DataFrame:
    """A CSV file or folder with the types that ``schema`` gives to its columns.

    Columns are found by their names in the header, whatever their order. Those that ``schema``
    does not name are left out, and so are those that the file lacks, but for the first, the key. A
    value that does not fit its type raises an error.
    """
    text = spark.read.options(**CSV_OPTIONS, nullValue=NULL_MARK, emptyValue="", multiLine="true", mode="FAILFAST").csv(path)
    text = text.withColumnsRenamed({old: new for old, new in (other_names or {}).items() if new not in text.columns})
    if schema[0].name not in text.columns:
        raise ValueError(f"{path} has no column {schema[0].name}")
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema if f.name in text.columns])


def star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The curated star: current facts, current customers, lookups and the default calendar."""
    s = Sources(spark, data_dir)
    return {
        "fact_reservations": current_bookings(s.reservations),
        "fact_flights": current_flights(s.flights),
        "dim_customers": current_customers(s.customers),
        "dim_brands": s.brands,
        "dim_vehicle_categories": s.vehicle_categories,
        "dim_agencies": s.agencies,
        "dim_airlines": s.airlines,
        "dim_calendar": build_calendar(spark),
    }


def export_star_csv(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each star table as the CSV folder of its name below ``out_dir``; returns (table_name, rows read back).

    A table is written aside and then takes the place of the one exported before, which stays as a
    hidden folder until the owner of ``out_dir`` removes it.
    """
    counts = []
    for name, df in star_tables(spark, data_dir).items():
        aside = store.new_version_path(os.path.join(out_dir, "_new", name))
        write_csv(df, aside)
        target = os.path.join(out_dir, name)
        store.put_in_place(spark, aside, target)
        counts.append((name, read_csv(spark, target, STAR_SCHEMAS[name]).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def read_star_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All tables of the star from a folder that holds each as ``<table>`` or ``<table>.csv``."""
    tables = {}
    for name, schema in STAR_SCHEMAS.items():
        places = [os.path.join(folder, name), os.path.join(folder, f"{name}.csv")]
        found = next((place for place in places if store.exists(spark, place)), None)
        if found is None:
            raise FileNotFoundError(f"{folder} holds no {name}")
        tables[name] = read_csv(spark, found, schema, OTHER_NAMES)
    return tables


def connected_bookings(star: dict[str, DataFrame]) -> DataFrame:
    """Every booking with its brand, customer, category, sales channel and season; nulls where a table has no such row."""
    lookups = {
        "brand_id": star["dim_brands"].select("brand_id", "brand_name", "brand_group"),
        "category_id": star["dim_vehicle_categories"].select("category_id", "category_name"),
        "agency_id": star["dim_agencies"].select("agency_id", "agency_name"),
        "day": star["dim_calendar"].select(F.col("date").alias("day"), "season"),
    }
    rows = star["fact_reservations"].withColumn("day", F.to_date("pickup_datetime"))
    for key, lookup in lookups.items():
        rows = rows.join(broadcast_if_small(lookup), key, "left")
    people = star["dim_customers"].select("customer_id", "first_name", "last_name", "email", "phone")
    return rows.join(people, "customer_id", "left").select(
        "reservation_id", "brand_name", "brand_group", "first_name", "last_name", "email", "phone", "category_name", "agency_name",
        "pickup_datetime", "season", "total_amount", "status",
    )
