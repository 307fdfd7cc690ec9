"""Streaming jobs over the change feeds, with Structured Streaming and ``foreachBatch``.

Each job reads a feed as a stream with its declared schema. A micro-batch is
added to an append-only log of versions and restates the totals of the days,
hours or brands it touches (:mod:`fleetlens.sources.version_log`). Progress
lives in the query's checkpoint folder, so a restarted query resumes after the
last committed batch; a batch that was applied but not committed is applied
again under its own number, so no row is lost or counted twice. Lateness
limits are row-level rules applied before the log.

``run_until_caught_up`` drives a query with the ``availableNow`` trigger: it
processes everything present and stops, which is how scheduled runs and the
tests use it; the same query runs continuously with a processing-time trigger.
A feed grows by new files; a file that is rewritten in place is not read again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.functions.dates import hour_start
from fleetlens.functions.numeric import pct
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.plans import reports
from fleetlens.plans.history import feed_batches
from fleetlens.plans.ingest import validate_reservations
from fleetlens.sources import store
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.tables import table_path
from fleetlens.sources.version_log import LatestTotals, VersionLog

# Alert thresholds: no-show percentage and minimum bookings of a (day, brand).
ALERT_TARGET = 10.0
ALERT_MIN_BOOKINGS = 20
# An arrival hour closes this many hours after it ends.
HOUR_CLOSE_HOURS = 3
# A pickup day freezes this many days after it ends.
DAY_FREEZE_DAYS = 10
# The first load of the KPI table is cut into at most this many monthly batches after its earlier part.
MAX_LATER_MONTHS = 99


def feed_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a feed table as a stream (a folder of files, or a single file)."""
    path = table_path(data_dir, name)
    fs, p = store._fs(spark, path)
    if not fs.getFileStatus(p).isDirectory():
        # A single file: a one-character class turns the name into a glob the file source accepts.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .trigger(availableNow=True)
        .option("checkpointLocation", checkpoint)
        .start()
    )
    query.awaitTermination()


# --- booking upserts ----------------------------------------------------------------------------


def stream_reservation_upserts(spark: SparkSession, data_dir: str, root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate each micro-batch, quarantine invalid rows, upsert the latest version per booking."""
    stream = feed_stream(spark, data_dir, "reservations", max_files_per_trigger)
    current = VersionLog(spark, os.path.join(root, "reservations"), stream.schema, "reservation_id", "updated_at")
    quarantine = os.path.join(root, "reservations_quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid, invalid = validate_reservations(batch)
        store.publish(invalid, os.path.join(quarantine, f"batch-{batch_id:012d}"))
        current.add(valid, batch_id)

    run_until_caught_up(stream, handle, os.path.join(root, "_checkpoint"))
    return current.latest()


# --- totals over the latest version per key -----------------------------------------------------


def stream_hourly_arrivals(spark: SparkSession, data_dir: str, root: str,
                           close_hours: int = HOUR_CLOSE_HOURS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arrivals per hour; reports later than the hour's end + ``close_hours`` are dropped.

    An hour is logged as closed (:func:`closed_hours`) when the newest report time seen passes its
    closing time. A report that was sent in time but delivered after that logs the corrected hour again.
    """
    closes = F.col("hour_start") + F.make_dt_interval(hours=F.lit(1 + close_hours))
    stream = (
        feed_stream(spark, data_dir, "flights", max_files_per_trigger)
        .select("flight_id", "reported_at", "status", "passengers_actual", hour_start("arrival_datetime").alias("hour_start"))
        .filter(F.col("reported_at") <= closes)
    )

    def totals(flights: DataFrame) -> DataFrame:
        return flights.groupBy("hour_start").agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("status") == "cancelled").alias("cancelled"),
            F.coalesce(F.sum(F.col("passengers_actual").cast("long")), F.lit(0)).alias("passengers"),
            F.max("reported_at").alias("newest_report"),
        )

    hours = LatestTotals(spark, root, stream.schema, "flight_id", "reported_at", ["hour_start"], totals)
    log = closed_hours(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        hours.apply(batch, batch_id)
        newest, before = (hours.stored.versions(b).agg(F.max("newest_report")).first()[0] for b in (batch_id, batch_id - 1))
        closing = F.lit(True) if before is None else (closes > F.lit(before).cast("timestamp_ntz")) & F.col("_filled")
        closed = hours.stored.latest(batch_id).filter(
            (closes <= F.lit(newest).cast("timestamp_ntz")) & (closing | (F.col("_batch") == batch_id)))
        counts = ["flights", "cancelled", "passengers"]
        closed = closed.select("hour_start", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts])
        unchanged = log.latest(batch_id - 1).select("hour_start", *counts)
        log.add(closed.join(unchanged, ["hour_start", *counts], "left_anti").withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    run_until_caught_up(stream, handle, os.path.join(root, "_checkpoint"))
    return hours.table().drop("newest_report")


def closed_hours(spark: SparkSession, root: str) -> VersionLog:
    """The closed hours that the arrivals stream under ``root`` has logged; a correction has a later ``batch_id``."""
    schema = StructType.fromDDL("hour_start timestamp_ntz, flights bigint, cancelled bigint, passengers bigint, batch_id bigint")
    return VersionLog(spark, os.path.join(root, "closed_hours"), schema, "hour_start", "batch_id")


def stream_no_show_alerts(spark: SparkSession, data_dir: str, root: str, brands: DataFrame,
                          target: float = ALERT_TARGET, min_bookings: int = ALERT_MIN_BOOKINGS,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert on (pickup day, brand) whose no-show rate is above ``target`` with enough bookings.

    An alert is logged once (:func:`raised_alerts`), in the batch that first raises it; the returned
    table is the set of (day, brand) above target on the current bookings.
    """
    names = brands.select("brand_id", "brand_name")
    stream = feed_stream(spark, data_dir, "reservations", max_files_per_trigger).select(
        "reservation_id", "updated_at", F.to_date("pickup_datetime").alias("date"), "brand_id", "status")

    def totals(bookings: DataFrame) -> DataFrame:
        return bookings.groupBy("date", "brand_id").agg(
            F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("status") == "no_show").alias("no_shows"))

    def alerts(days: DataFrame) -> DataFrame:
        return (
            days.join(broadcast_if_small(names), "brand_id")
            .withColumn("no_show_pct", pct("no_shows", "bookings"))
            .filter((F.col("bookings") >= min_bookings) & (F.col("no_show_pct") > F.lit(float(target))))
            .select("date", "brand_name", "bookings", "no_shows", "no_show_pct")
        )

    days = LatestTotals(spark, root, stream.schema, "reservation_id", "updated_at", ["date", "brand_id"], totals)
    log = raised_alerts(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        raised = alerts(days.apply(batch, batch_id))
        fresh = raised.join(log.versions(batch_id - 1).select("date", "brand_name"), ["date", "brand_name"], "left_anti")
        log.add(fresh.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    run_until_caught_up(stream, handle, os.path.join(root, "_checkpoint"))
    return alerts(days.table())


def raised_alerts(spark: SparkSession, root: str) -> VersionLog:
    """The alerts that the no-show stream under ``root`` has raised, each once."""
    schema = StructType.fromDDL("date date, brand_name string, bookings bigint, no_shows bigint, no_show_pct double, batch_id bigint")
    return VersionLog(spark, os.path.join(root, "alerts"), schema, ["date", "brand_name"], "batch_id")


def stream_daily_revenue(spark: SparkSession, data_dir: str, root: str, freeze_days: int = DAY_FREEZE_DAYS,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Bookings and revenue per pickup day; a day stops changing ``freeze_days`` after it ends."""
    stream = (
        feed_stream(spark, data_dir, "reservations", max_files_per_trigger)
        .select("reservation_id", "updated_at", "total_amount", F.to_date("pickup_datetime").alias("date"))
        .filter(F.col("updated_at") <= F.date_add("date", 1 + freeze_days).cast("timestamp_ntz"))
    )

    def totals(bookings: DataFrame) -> DataFrame:
        return bookings.groupBy("date").agg(
            F.count(F.lit(1)).alias("bookings"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))

    days = LatestTotals(spark, root, stream.schema, "reservation_id", "updated_at", ["date"], totals)
    run_until_caught_up(stream, days.apply, os.path.join(root, "_checkpoint"))
    return days.table()


def restate_daily_kpis(spark: SparkSession, data_dir: str, root: str, later_months: int = 3,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily KPI table under ``root`` right as feed files arrive; returns the table.

    The first load is applied as its earlier months, then one batch for each of the last
    ``later_months``; from then on, each run applies the files that came since. A batch restates only
    the pickup dates that its bookings have or had.
    """
    columns = ["reservation_id", "customer_id", "pickup_datetime", "rental_days", "total_amount", "status",
               "is_vip", "is_corporate", "updated_at"]
    stream = feed_stream(spark, data_dir, "reservations", max_files_per_trigger).select(
        *columns, F.to_date("pickup_datetime").alias("fecha"))
    kpis = LatestTotals(spark, root, stream.schema, "reservation_id", "updated_at", ["fecha"], reports.daily_kpi_sums)

    def handle(batch: DataFrame, batch_id: int) -> None:
        number = batch_id * (MAX_LATER_MONTHS + 1)
        parts = feed_batches(batch, min(later_months, MAX_LATER_MONTHS)) if kpis.feed.is_new(number) else [F.lit(True)]
        for i, part in enumerate(parts):
            kpis.apply(batch.filter(part), number + i)

    run_until_caught_up(stream, handle, os.path.join(root, "_checkpoint"))
    return reports.daily_kpis_finish(kpis.table())
