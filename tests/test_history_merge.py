"""Merges into a type-2 history, on versions made up for the tests."""

from __future__ import annotations

import os

from fleetlens.operators import latest
from fleetlens.operators.scd2 import Type2History


def test_first_load_stores_its_versions_aside_once(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(1, 10, "a"), (1, 10, "a"), (1, 30, "c"), (2, 5, "x"), (None, 7, "n")], "k long, v long, s string")
    late = spark.createDataFrame([(1, 20, "b"), (2, 9, "y"), (3, None, "z")], "k long, v long, s string")
    history, frame, stored = Type2History(spark, str(tmp_path), "k", "v", ["s"]), type(rows), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, eager=True: stored.append(df) or checkpoint(df, eager))
    history.merge(rows, 0)
    assert len(stored) == 1
    history.merge(late, 1)
    found = {(r.k, r.version, r.valid_from, r.valid_to, r.is_current, r.s) for r in history.table().collect()}
    assert found == {
        (1, 1, 10, 20, False, "a"), (1, 2, 20, 30, False, "b"), (1, 3, 30, None, True, "c"), (2, 1, 5, 9, False, "x"), (2, 2, 9, None, True, "y"),
        (3, 1, None, None, True, "z"), (None, 1, 7, None, True, "n")}


def _rows_of(history):
    return sorted((tuple(r) for r in history.table().collect()), key=str)


def test_versions_that_come_in_order_leave_closed_ones_unread(spark, tmp_path, monkeypatch):
    history, read = Type2History(spark, str(tmp_path), "k", "v", ["s"]), []
    closed_latest = history._closed_latest
    monkeypatch.setattr(history, "_closed_latest", lambda *keys: read.append(keys) or closed_latest(*keys))
    history.merge(spark.createDataFrame([(1, 10, "a"), (1, 20, "b"), (2, 5, "x")], "k long, v long, s string"), 0)
    history.merge(spark.createDataFrame([(1, 30, "c"), (3, 1, "z"), (3, 2, "y")], "k long, v long, s string"), 1)
    assert not read
    history.merge(spark.createDataFrame([(1, 15, "late"), (2, 6, "w")], "k long, v long, s string"), 2)
    assert len(read) == 1
    assert _rows_of(history) == [
        (1, 1, 10, 15, False, "a"), (1, 2, 15, 20, False, "late"), (1, 3, 20, 30, False, "b"), (1, 4, 30, None, True, "c"),
        (2, 1, 5, 6, False, "x"), (2, 2, 6, None, True, "w"), (3, 1, 1, 2, False, "z"), (3, 2, 2, None, True, "y")]


def test_repeated_empty_and_keyless_merges(spark, tmp_path):
    history = Type2History(spark, str(tmp_path), "k", "v", ["s"])
    merge = lambda rows, n: history.merge(spark.createDataFrame(rows, "k long, v long, s string"), n)
    merge([(1, 10, "a"), (None, 7, "n")], 0)
    merge([(1, 20, "b"), (1, 30, "c"), (None, 7, "n"), (1, None, "u")], 1)
    before, files = _rows_of(history), sum(f.endswith(".parquet") for _, _, found in os.walk(history.closed_path) for f in found)
    assert before == [(1, 1, None, 10, False, "u"), (1, 2, 10, 20, False, "a"), (1, 3, 20, 30, False, "b"), (1, 4, 30, None, True, "c"),
                      (None, 1, 7, None, True, "n"), (None, 2, 7, None, True, "n")]
    merge([], 2)
    merge([(1, 20, "b"), (1, 30, "c")], 3)
    assert _rows_of(history) == before
    assert sum(f.endswith(".parquet") for _, _, found in os.walk(history.closed_path) for f in found) == files


def test_long_histories_are_read_in_more_partitions(spark, tmp_path, monkeypatch):
    history = Type2History(spark, str(tmp_path), "k", "v", ["s"])
    history.merge(spark.createDataFrame([(1, 10, "a"), (1, 20, "b"), (2, 5, "x")], "k long, v long, s string"), 0)
    before = _rows_of(history)
    monkeypatch.setattr(latest, "PARTITION_BYTES", 10)
    assert "REPARTITION_BY_NUM" in history.table()._jdf.queryExecution().executedPlan().toString()
    assert _rows_of(history) == before
