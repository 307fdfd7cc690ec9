"""Totals over the latest versions stay right through stops, late rows, moved keys and folded logs."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from conftest import assert_same_rows
from fleetlens import jobs
from fleetlens.sources import store
from fleetlens.sources.tables import read_table
from fleetlens.sources.version_log import LatestTotals, VersionLog
from fleetlens.streaming import feeds

SCHEMA = StructType().add("id", "long").add("sent", "integer").add("day", "string").add("amount", "long")


def _day_totals(rows):
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))


def _expected(batches):
    latest = {}
    for row in (r for batch in batches for r in batch):
        if row[0] not in latest or row[1] > latest[row[0]][1]:
            latest[row[0]] = row
    days = {}
    for _, _, day, amount in latest.values():
        n, total = days.get(day, (0, None))
        days[day] = (n + 1, total if amount is None else (total or 0) + amount)
    return {(day, *values) for day, values in days.items()}


def _batches():
    """Made-up bookings that move between days (one of them null), repeat, and arrive out of order."""
    rng = random.Random(4)
    rows = [(i, sent, rng.choice(["mon", "tue", "wed", None]), rng.choice([None, 1, 5])) for i in range(6) for sent in range(4)]
    rng.shuffle(rows)
    return [rows[:9], rows[9:17] + rows[:2], [], rows[17:]]


class _Stop(Exception):
    pass


def _stopping_at(monkeypatch, write: int):
    """Let ``write`` writes pass, then fail as a lost process would."""
    left, publish = [write], store.publish

    def limited(*args, **kwargs):
        if left[0] == 0:
            raise _Stop
        left[0] -= 1
        return publish(*args, **kwargs)

    monkeypatch.setattr(store, "publish", limited)


def test_totals_follow_every_batch_and_folding_changes_nothing(spark, tmp_path):
    days = LatestTotals(spark, str(tmp_path), SCHEMA, "id", "sent", ["day"], _day_totals)
    assert days.table().count() == 0
    days.feed.fold_after = days.stored.fold_after = 1
    batches = _batches()
    for i, rows in enumerate(batches):
        days.apply(spark.createDataFrame(rows, SCHEMA), i)
        assert {tuple(r) for r in days.table().collect()} == _expected(batches[: i + 1])
    assert any(name.startswith("upto-") for name in os.listdir(tmp_path / "versions"))


@pytest.mark.parametrize("write", range(4))
def test_a_stop_between_any_two_writes_counts_nothing_twice(spark, tmp_path, monkeypatch, write):
    batches = [_batches()[0], _batches()[1]]
    days = LatestTotals(spark, str(tmp_path), SCHEMA, "id", "sent", ["day"], _day_totals)
    done = 0
    with monkeypatch.context() as patch:
        _stopping_at(patch, write)
        with pytest.raises(_Stop):
            for rows in batches:
                days.apply(spark.createDataFrame(rows, SCHEMA), done)
                done += 1
    for i in range(done, len(batches)):
        days.apply(spark.createDataFrame(batches[i], SCHEMA), i)
    assert {tuple(r) for r in days.table().collect()} == _expected(batches)


def test_a_batch_restates_only_the_days_it_touches(spark, tmp_path):
    days = LatestTotals(spark, str(tmp_path), SCHEMA, "id", "sent", ["day"], _day_totals)
    days.apply(spark.createDataFrame([(1, 1, "mon", 5), (2, 1, "tue", 5), (3, 1, "wed", 5)], SCHEMA), 0)
    moved = days.apply(spark.createDataFrame([(1, 2, "tue", 7)], SCHEMA), 1).select("day", "n", "amount")
    assert {tuple(r) for r in moved.collect()} == {("mon", None, None), ("tue", 2, 12)}


def test_log_takes_one_version_per_key_and_day(spark, tmp_path):
    days = LatestTotals(spark, str(tmp_path), SCHEMA, "id", "sent", ["day"], _day_totals)
    versions = [(1, 1, "mon", 5), (1, 2, "mon", 6), (1, 2, "mon", 6), (1, 3, "tue", 7), (1, 4, "tue", 8), (2, None, None, 1), (2, 1, None, 2), (None, 1, "mon", 3)]
    days.apply(spark.createDataFrame(versions, SCHEMA), 0)
    assert {tuple(r) for r in days.feed.versions().collect()} == {(1, 2, "mon", 6), (1, 4, "tue", 8), (2, 1, None, 2), (None, 1, "mon", 3)}
    assert days.feed.versions().count() == 4
    assert {tuple(r) for r in days.table().collect()} == {("tue", 1, 8), (None, 1, 2), ("mon", 1, 3)}
    restated = days.apply(spark.createDataFrame([(1, 5, "wed", 9)], SCHEMA), 1)
    assert {r.day for r in restated.collect()} == {"mon", "tue", "wed"}


def test_log_without_batches_is_empty(spark, tmp_path):
    assert VersionLog(spark, str(tmp_path / "none"), SCHEMA, "id", "sent").latest().count() == 0


def test_daily_kpis_resume_and_take_rows_that_come_after_a_finished_run(spark, odd_dir, tmp_path, monkeypatch):
    feed, root = tmp_path / "feed", str(tmp_path / "kpis")
    rows = read_table(spark, odd_dir, "reservations")
    late = F.pmod(F.xxhash64("reservation_id", "updated_at"), F.lit(5)) == 0
    path = str(feed / "reservations.parquet")
    rows.filter(~late).write.parquet(path)
    with monkeypatch.context() as patch:
        _stopping_at(patch, 3)
        with pytest.raises(Exception, match="_Stop"):
            feeds.restate_daily_kpis(spark, str(feed), root, later_months=2)
    assert_same_rows(feeds.restate_daily_kpis(spark, str(feed), root, later_months=2).collect(),
                     jobs.daily_kpis(spark, str(feed)).collect())
    rows.filter(late).write.mode("append").parquet(path)
    assert_same_rows(feeds.restate_daily_kpis(spark, str(feed), root, later_months=2).collect(),
                     jobs.daily_kpis(spark, odd_dir).collect())


def test_an_hour_is_logged_when_it_closes_and_again_when_a_delayed_report_changes_it(spark, tmp_path):
    """Made-up reports: flight 1 and 2 land at 10, flight 3 at 18; the report of flight 2 is delivered last."""
    at = lambda hour, minute=0: dt.datetime(2026, 3, 1, hour, minute)
    path, root = str(tmp_path / "flights.parquet"), str(tmp_path / "out")
    known = feeds.SCHEMAS["flights"]

    def deliver(*reports):
        full = [{**dict.fromkeys(known.fieldNames()), **dict(zip(("flight_id", "arrival_datetime", "reported_at"), r)),
                 "status": "on_time", "passengers_actual": 100} for r in reports]
        spark.createDataFrame([tuple(r[c] for c in known.fieldNames()) for r in full], known).coalesce(1).write.mode("append").parquet(path)
        return {(r.hour_start.hour, r.flights) for r in feeds.stream_hourly_arrivals(spark, str(tmp_path), root).collect()}

    log = lambda: sorted((r.batch_id, r.hour_start.hour, r.flights) for r in feeds.closed_hours(spark, root).versions().collect())
    assert deliver((1, at(10), at(10, 5))) == {(10, 1)}
    assert log() == []
    assert deliver((3, at(18), at(18, 5))) == {(10, 1), (18, 1)}
    assert log() == [(1, 10, 1)]
    assert deliver((2, at(10, 30), at(11)), (1, at(10), at(10, 5))) == {(10, 2), (18, 1)}
    assert log() == [(1, 10, 1), (2, 10, 2)]
    assert deliver((1, at(10), at(10, 5))) == {(10, 2), (18, 1)}
    assert log() == [(1, 10, 1), (2, 10, 2)]
