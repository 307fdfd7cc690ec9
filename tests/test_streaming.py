"""Streaming jobs fed several files in shuffled order, one file per micro-batch, equal the batch answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows
from fleetlens.plans import sql
from fleetlens.sources.tables import read_table
from fleetlens.streaming import feeds


@pytest.fixture(scope="module")
def split_dir(spark, odd_dir, tmp_path_factory):
    """The odd tables, with each feed cut into several files in a shuffled order."""
    out = str(tmp_path_factory.mktemp("split"))
    for name in ("reservations", "flights"):
        df = read_table(spark, odd_dir, name)
        df.repartition(5, F.rand(11)).write.parquet(os.path.join(out, f"{name}.parquet"))
    for name in ("brands", "customers", "vehicle_categories", "agencies", "airlines"):
        read_table(spark, odd_dir, name).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def _reference(name: str, data_dir: str):
    return duck_rows(sql.load(name).replace(".parquet')", "/*.parquet')"), data_dir)


def test_upserts_rerun_changes_nothing(spark, split_dir, tmp_path):
    first = feeds.stream_reservation_upserts(spark, split_dir, str(tmp_path), max_files_per_trigger=2).count()
    again = feeds.stream_reservation_upserts(spark, split_dir, str(tmp_path), max_files_per_trigger=2).count()
    assert first == again


def test_hourly_arrivals(spark, split_dir, tmp_path, odd_dir):
    rows = feeds.stream_hourly_arrivals(spark, split_dir, str(tmp_path), max_files_per_trigger=1).collect()
    assert_same_rows(rows, duck_rows(sql.load("stream_hourly_arrivals"), odd_dir))


def test_daily_revenue(spark, split_dir, tmp_path, odd_dir):
    rows = feeds.stream_daily_revenue(spark, split_dir, str(tmp_path), max_files_per_trigger=1).collect()
    assert_same_rows(rows, duck_rows(sql.load("stream_daily_revenue"), odd_dir))


def test_no_show_alerts(spark, split_dir, tmp_path, odd_dir):
    brands = read_table(spark, split_dir, "brands")
    rows = feeds.stream_no_show_alerts(spark, split_dir, str(tmp_path), brands, max_files_per_trigger=1).collect()
    assert_same_rows(rows, duck_rows(sql.load("stream_no_show_alerts"), odd_dir))
    log = feeds.raised_alerts(spark, str(tmp_path)).versions()
    assert log.count() == log.select("date", "brand_name").distinct().count()
    assert {(r.date, r.brand_name) for r in rows} <= {(r.date, r.brand_name) for r in log.collect()}


def test_restated_daily_kpis_equal_daily_report(spark, odd_dir, tmp_path):
    from fleetlens import jobs

    restated = feeds.restate_daily_kpis(spark, odd_dir, str(tmp_path), later_months=4).collect()
    direct = jobs.daily_kpis(spark, odd_dir).collect()
    assert_same_rows(restated, direct)


def test_streams_without_usable_rows_return_no_rows(spark, odd_dir, tmp_path):
    """Every booking is sent years after its pickup day, and every flight report years after the arrival."""
    folder = str(tmp_path / "late")
    for name, sent in (("reservations", "updated_at"), ("flights", "reported_at")):
        rows = read_table(spark, odd_dir, name).limit(50)
        rows.withColumn(sent, F.expr(f"{sent} + INTERVAL 5 YEARS")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for stream in (feeds.stream_daily_revenue, feeds.stream_hourly_arrivals):
        assert stream(spark, folder, str(tmp_path / stream.__name__)).count() == 0
