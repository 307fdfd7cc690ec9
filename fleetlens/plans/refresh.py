"""Scheduled runs of the seven operational reports: from the raw feeds, or from curated tables alone.

Published tables are versioned (:mod:`fleetlens.sources.store`), so a report is replaced only when its
new version is complete, and a stopped run can be started again.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.calendar import build_calendar
from fleetlens.operators.latest import current_bookings, current_flights
from fleetlens.plans import ingest
from fleetlens.plans.reports import DEFAULT_AS_OF, REPORT_ITEMS, operational_reports
from fleetlens.sources import store
from fleetlens.sources.schemas import LOOKUPS, SCHEMAS
from fleetlens.sources.tables import Sources, table_path


def refresh_reports(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Ingest, load lookups, build the calendar, then rewrite the seven reports; ``as_of`` is the day of the plan.

    The files of every table are listed once, at the start, and the reports read current facts that
    were written from those files. Rows that arrive meanwhile wait for the next run. A finished step
    leaves a marker under a fingerprint of the input files, so a rerun after a stop goes on behind it.
    """
    names = ("reservations", "flights", "customers", *LOOKUPS)
    # The fingerprint comes first: a file that slips in between is read now and again by the next run.
    marks = os.path.join(out_dir, "_progress", store.input_fingerprint(spark, [table_path(data_dir, n) for n in names]))
    sources = Sources(spark, data_dir)
    for name in names:
        sources.table(name)

    def once(step: str, run) -> str:
        marker = os.path.join(marks, step)
        done = store.read_marker(spark, marker)
        if done is None:
            done = run()
            store.write_marker(spark, marker, done)
        return done

    def ingested(name: str, run) -> list[DataFrame]:
        """The valid current rows of a feed, and its quarantine."""
        paths = json.loads(once(f"ingested_{name}", lambda: json.dumps(dataclasses.astuple(run(sources, out_dir)))))
        return [spark.read.schema(SCHEMAS[name]).parquet(path).select(*SCHEMAS[name].fieldNames()) for path in paths]

    booking_tables = ingested("reservations", ingest.ingest_reservations)
    flight_tables = ingested("flights", ingest.ingest_flights)
    customers = once("ingest_customers", lambda: ingest.ingest_customers(sources, out_dir).current_path)
    lookups = json.loads(once("load_lookup_tables", lambda: json.dumps(ingest.publish_lookups(sources, out_dir))))
    once("calendar", lambda: store.publish(build_calendar(spark), os.path.join(out_dir, "calendar")))
    # The reports cover all current facts, also those that ingestion keeps apart as invalid.
    facts = os.path.join(out_dir, "_snapshot")
    bookings = once("bookings", lambda: store.publish(
        ingest.with_quarantined(*booking_tables, "reservation_id", current_bookings), os.path.join(facts, "reservations")))
    flights = once("flights", lambda: store.publish(
        ingest.with_quarantined(*flight_tables, "flight_id", current_flights), os.path.join(facts, "flights")))

    read = spark.read.parquet
    frames = operational_reports(read(bookings), read(bookings), read(flights), read(customers),
                                 {name: read(path) for name, path in lookups.items()}, as_of)
    rows = []
    for name, report in frames.items():
        step = f"{name}-{as_of}" if name == "daily_game_plan" else name
        path = once(step, lambda: store.publish(report, os.path.join(out_dir, "reports", name)))
        rows.append((name, read(path).count()))
    return spark.createDataFrame(rows, "report_name string, rows bigint")


def load_curated(sources: Sources, curated_dir: str) -> None:
    """Write the curated tables that reports and other jobs read: valid current facts, customers and lookups."""
    ingest.ingest_reservations(sources, curated_dir)
    ingest.ingest_flights(sources, curated_dir)
    ingest.ingest_customers(sources, curated_dir)
    ingest.publish_lookups(sources, curated_dir)


def reports_from_curated(spark: SparkSession, curated_dir: str, out_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write the seven reports from the tables under ``curated_dir``, with the counter plan of ``as_of``.

    The feeds are not read, so reports change only when new curated tables are loaded. Returns, per
    report, its rows and how many bookings or flights they cover.
    """
    def current(name: str, where=None) -> DataFrame:
        return ingest.read_current(spark, curated_dir, name, where)

    frames = operational_reports(
        current("reservations", F.col("pickup_date") == F.lit(as_of)), current("reservations"), current("flights"),
        current("customers"), {name: current(name) for name in LOOKUPS}, as_of)
    rows = []
    for name, report in frames.items():
        written = spark.read.parquet(store.publish(report, os.path.join(out_dir, name)))
        items = F.count(F.lit(1)) if REPORT_ITEMS[name] is None else F.coalesce(F.sum(REPORT_ITEMS[name]), F.lit(0))
        rows.append((name, *written.agg(F.count(F.lit(1)), items).first()))
    return spark.createDataFrame(rows, "report_name string, rows bigint, items bigint")
