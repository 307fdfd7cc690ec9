"""Jobs that write: reruns resume instead of redoing work, and published tables read back whole."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows
from fleetlens.operators.latest import current_bookings
from fleetlens.plans import exchange, ingest, refresh, reports, sql
from fleetlens.sources import store
from fleetlens.sources.schemas import LOOKUPS, SCHEMAS
from fleetlens.sources.tables import Sources, read_table


def test_refresh_resumes_without_rewriting_reports(spark, small_dir, tmp_path):
    out = str(tmp_path)
    first = sorted(refresh.refresh_reports(spark, small_dir, out).collect())
    versions = {n: store.complete_versions(spark, os.path.join(out, "reports", n)) for n in reports.REPORT_ITEMS}
    again = sorted(refresh.refresh_reports(spark, small_dir, out).collect())
    assert first == again
    for name in reports.REPORT_ITEMS:
        assert store.complete_versions(spark, os.path.join(out, "reports", name)) == versions[name]
        assert len(versions[name]) == 1
    assert_same_rows(first, duck_rows(sql.load("refresh_reports"), small_dir))


def _growing_feed(spark, source_dir, folder):
    """A copy of the tables whose feeds are folders, and a function that delivers another file of bookings."""
    for name in ("reservations", "flights", "customers", *LOOKUPS):
        read_table(spark, source_dir, name).write.parquet(os.path.join(folder, f"{name}.parquet"))

    def deliver():
        new = read_table(spark, source_dir, "reservations").withColumn("reservation_id", F.col("reservation_id") + 10**12)
        new.write.mode("append").parquet(os.path.join(folder, "reservations.parquet"))

    return deliver


def test_rows_that_arrive_during_a_refresh_wait_for_the_next(spark, small_dir, tmp_path, monkeypatch):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    deliver, publish, written = _growing_feed(spark, small_dir, feed), store.publish, []

    def publish_while_rows_arrive(df, table_dir, *args, **kwargs):
        if not written:
            deliver()
        written.append(table_dir)
        return publish(df, table_dir, *args, **kwargs)

    monkeypatch.setattr(store, "publish", publish_while_rows_arrive)
    counts = refresh.refresh_reports(spark, feed, out).collect()
    assert_same_rows(counts, duck_rows(sql.load("refresh_reports"), small_dir))
    read = lambda: store.read_latest(spark, os.path.join(out, "reports", "daily_kpis")).agg(F.sum("reservas_totales")).first()[0]
    before = read()
    refresh.refresh_reports(spark, feed, out)
    assert read() == 2 * before


def test_refresh_reads_each_feed_only_to_ingest_it(spark, small_dir, tmp_path, monkeypatch):
    publish, readers = store.publish, []

    def publish_and_note(df, table_dir, *args, **kwargs):
        readers.extend(os.path.basename(table_dir) for f in df.inputFiles() if f.endswith(("/reservations.parquet", "/flights.parquet")))
        return publish(df, table_dir, *args, **kwargs)

    monkeypatch.setattr(store, "publish", publish_and_note)
    refresh.refresh_reports(spark, small_dir, str(tmp_path))
    assert sorted(readers) == ["flights", "flights_quarantine", "reservations", "reservations_quarantine"]


def _made_up_bookings(spark, versions):
    """Bookings made up for the tests; each is (reservation_id, hour of updated_at, rental_days), 9 days being invalid."""
    day, known = dt.datetime(2026, 3, 1), SCHEMAS["reservations"]
    full = {**dict.fromkeys(known.fieldNames()), "brand_id": 1, "customer_id": 1, "category_id": 1, "pickup_datetime": day,
            "return_datetime": day, "daily_rate_applied": decimal.Decimal(1), "status": "activa", "created_at": day}
    rows = [full | {"reservation_id": key, "updated_at": None if hour is None else day.replace(hour=hour), "rental_days": days}
            for key, hour, days in versions]
    return spark.createDataFrame([tuple(r[c] for c in known.fieldNames()) for r in rows], known)


@pytest.mark.parametrize("versions", [
    [(1, 1, 2), (1, 2, 3), (2, 1, 2), (2, 2, 9), (3, 1, 9), (3, 2, 2), (3, 2, 2), (4, 1, 9), (4, 2, 9), (4, 2, 9), (5, 1, 2), (5, None, 3),
     (6, None, 3), (None, 1, 2), (None, 2, 3), (7, 1, 2), (7, 2, None)],
    [(1, 1, 2), (1, 2, 3), (2, 1, 2)],
    [(1, 1, 9), (1, 2, 9)],
    [],
], ids=["mixed", "all valid", "none valid", "empty"])
def test_refresh_covers_the_latest_version_of_every_booking(spark, small_dir, tmp_path, versions):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    for name in ("flights", "customers", *LOOKUPS):
        read_table(spark, small_dir, name).write.parquet(os.path.join(feed, f"{name}.parquet"))
    _made_up_bookings(spark, versions).write.parquet(os.path.join(feed, "reservations.parquet"))
    refresh.refresh_reports(spark, feed, out)
    found = store.read_latest(spark, os.path.join(out, "_snapshot", "reservations"))
    assert_same_rows(found.collect(), current_bookings(read_table(spark, feed, "reservations")).collect())


def test_reports_on_curated_tables_change_only_with_the_next_load(spark, odd_dir, tmp_path):
    feed, curated = str(tmp_path / "feed"), str(tmp_path / "curated")
    deliver = _growing_feed(spark, odd_dir, feed)
    refresh.load_curated(Sources(spark, feed), curated)
    expected = duck_rows(sql.load("reports_from_curated"), odd_dir)
    deliver()
    run = lambda day=reports.DEFAULT_AS_OF: refresh.reports_from_curated(spark, curated, str(tmp_path / "out"), day)
    assert_same_rows(run().collect(), expected)
    refresh.load_curated(Sources(spark, feed), curated)
    doubled = {r.report_name: r["items"] for r in run().collect()}
    assert doubled == {name: items * (1 if name == "daily_flight_flow" else 2) for name, _, items in expected}
    empty = {r.report_name: (r.rows, r["items"]) for r in run(dt.date(1999, 1, 1)).collect()}
    assert empty["daily_game_plan"] == (0, 0) and empty["daily_kpis"][1] == doubled["daily_kpis"]


def test_ingest_rerun_publishes_the_same_table(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    ingest.ingest_reservations(Sources(spark, odd_dir), out)
    ingest.ingest_reservations(Sources(spark, odd_dir), out)
    assert len(store.complete_versions(spark, os.path.join(out, "reservations"))) == 2
    rows = ingest.read_current(spark, out, "reservations").collect()
    assert_same_rows(rows, duck_rows(sql.load("ingest_reservations"), odd_dir))


# Made-up texts that a careless reader or writer of CSV would change.
TEXTS = ["a\rb", "a\r\nb", "\n", " lead", "tail ", '"', '""', "a,b", "", None, "\\", '\\"', "NA", "null", "\t", "#x", "0012", "é😀", "True", "\x00", '"x",']


def test_csv_files_keep_every_value(spark, tmp_path):
    moment = dt.datetime(2026, 3, 1, 5, 6, 7, 89)
    rows = [(i, text, i % 2 == 0, moment.replace(microsecond=i * 1000 + 7 * (i % 3)), decimal.Decimal(i) / 100, i / 7, None) for i, text in enumerate(TEXTS)]
    rows += [(None, "all null but this", None, None, None, None, None), (99, "midnight", False, dt.datetime(1999, 1, 1), None, None, "")]
    df = spark.createDataFrame(rows, "id long, email string, vip boolean, sent timestamp_ntz, paid decimal(12,2), share double, last string")
    path = str(tmp_path / "t")
    exchange.write_csv(df, path)
    back = exchange.read_csv(spark, path, df.schema)
    assert back.schema == df.schema
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_plain_files_are_read_by_column_name(spark, tmp_path):
    (tmp_path / "dim_brands.csv").write_text('priority,group,brand_id,brand_name,note\nhigh,G,1,"One, Inc",x\n,"",2,,\n', encoding="utf-8")
    back = exchange.read_csv(spark, str(tmp_path / "dim_brands.csv"), exchange.STAR_SCHEMAS["dim_brands"], exchange.OTHER_NAMES)
    assert back.columns == ["brand_id", "brand_name", "brand_group", "priority"]
    assert [tuple(r) for r in back.orderBy("brand_id").collect()] == [(1, "One, Inc", "G", "high"), (2, None, "", None)]
    with pytest.raises(FileNotFoundError, match="fact_reservations"):
        exchange.read_star_csv(spark, str(tmp_path))


def test_export_replaces_the_one_before_and_reads_back_equal(spark, odd_dir, small_dir, tmp_path):
    out = str(tmp_path)
    exchange.export_star_csv(spark, small_dir, out)
    counts = {r.table_name: r.rows for r in exchange.export_star_csv(spark, odd_dir, out).collect()}
    back, written = exchange.read_star_csv(spark, out), exchange.star_tables(spark, odd_dir)
    assert set(back) == set(counts) == set(written)
    for name, table in written.items():
        assert spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(os.path.join(out, name)).count() == counts[name]
        assert back[name].exceptAll(table).count() == 0 and table.exceptAll(back[name]).count() == 0
    assert sum(name.startswith("_replaced-") for name in os.listdir(out)) == len(counts)
