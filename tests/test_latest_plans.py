"""Picking the latest version deals rows out by key before it sorts them, so no task sorts all it has read.

Large tables go to more partitions, so what a task sorts does not grow with the table.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from fleetlens.operators import latest
from fleetlens.operators.latest import current_bookings, current_flights
from fleetlens.plans import ingest, reports
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.tables import Sources
from fleetlens.sources.version_log import VersionLog


def sorts_before_shuffle(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan
    return "Sort" in plan.partition("Exchange hashpartitioning")[2]


MANY_ROWS = 100_000_000


def many_rows(spark, name: str):
    """A feed of ``MANY_ROWS`` rows that is planned but never read."""
    row = F.col("id")
    value = {"timestamp_ntz": F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"), "boolean": row % 2 == 0}
    fields = [(f.name, f.dataType.simpleString()) for f in SCHEMAS[name]]
    return spark.range(MANY_ROWS).select(*[value.get(kind, row.cast(kind)).alias(column) for column, kind in fields])


def partitions(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return int(re.search(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan)[1])


def test_current_bookings(spark, small_dir):
    assert not sorts_before_shuffle(current_bookings(Sources(spark, small_dir).reservations))


def test_ingested_bookings(spark, small_dir):
    assert not sorts_before_shuffle(ingest.current_valid_bookings(Sources(spark, small_dir).reservations))


def test_version_log(spark, small_dir, tmp_path):
    log = VersionLog(spark, str(tmp_path), SCHEMAS["reservations"], "reservation_id", "updated_at")
    log.add(Sources(spark, small_dir).reservations, 0)
    assert not sorts_before_shuffle(log.latest())


def test_current_flights(spark, small_dir):
    assert not sorts_before_shuffle(current_flights(Sources(spark, small_dir).flights))


def test_ingested_flights(spark, small_dir):
    assert not sorts_before_shuffle(ingest.current_valid_flights(Sources(spark, small_dir).flights))


def test_ingested_bookings_of_a_large_feed(spark):
    assert MANY_ROWS / partitions(ingest.current_valid_bookings(many_rows(spark, "reservations"))) < 500_000


def test_large_version_log(spark, small_dir, tmp_path, monkeypatch):
    log = VersionLog(spark, str(tmp_path), SCHEMAS["reservations"], "reservation_id", "updated_at")
    log.add(Sources(spark, small_dir).reservations, 0)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitions(log.latest()) == usual
    monkeypatch.setattr(latest, "PARTITION_BYTES", 1000)
    assert partitions(log.latest()) > usual


def test_current_bookings_of_a_large_feed(spark):
    assert MANY_ROWS / partitions(current_bookings(many_rows(spark, "reservations"))) < 500_000


def test_ingested_flights_of_a_large_feed(spark):
    assert MANY_ROWS / partitions(ingest.current_valid_flights(many_rows(spark, "flights"))) < 500_000


def test_empty_version_log(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path), SCHEMAS["reservations"], "reservation_id", "updated_at")
    assert log.latest().collect() == []


def test_latest_of_rows_without_a_known_size(spark):
    versions = spark.createDataFrame([(1, 10, "a"), (1, 11, "b"), (2, 5, "c")], "k int, v int, name string")
    assert sorted(latest.latest_version(versions, "k", "v").collect()) == [(1, 11, "b"), (2, 5, "c")]
    assert sorted(latest.latest_version(versions.select("k", "v"), "k", "v").collect()) == [(1, 11), (2, 5)]


def partitions_by_customer(df) -> list[int]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [int(n) for n in re.findall(r"Exchange hashpartitioning\([^()]*customer_id#\d+L?, (\d+)\)", plan)]


def bookings_of_many_days(spark, rows: int):
    """Made-up bookings on five days, by six customers and by nobody known."""
    row = F.col("id")
    return spark.range(rows).select(
        F.when(row % 7 > 0, row % 7).alias("customer_id"),
        F.timestamp_seconds(row % 5 * 86400).cast("timestamp_ntz").alias("pickup_datetime"),
        F.lit("no_show").alias("status"), F.lit(2).alias("rental_days"), row.cast("decimal(12,2)").alias("total_amount"),
        (row % 2 == 0).alias("is_vip"), (row % 3 == 0).alias("is_corporate"))


def test_daily_kpis_of_a_large_table(spark):
    dealt_out = partitions_by_customer(reports.daily_kpi_sums(bookings_of_many_days(spark, MANY_ROWS)))
    assert len(dealt_out) == 1 and MANY_ROWS / dealt_out[0] < 500_000


def test_daily_kpis_do_not_depend_on_partitions(spark, monkeypatch):
    bookings = bookings_of_many_days(spark, 3500)
    usual = reports.daily_kpis(bookings)
    monkeypatch.setattr(latest, "PARTITION_BYTES", 10_000)
    many = reports.daily_kpis(bookings)
    assert partitions_by_customer(many) > partitions_by_customer(usual)
    assert many.collect() == usual.collect()
    assert [(r.reservas_totales, r.clientes_unicos) for r in many.collect()] == [(700, 6)] * 5
