"""Operators against brute-force answers on small inputs built here, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators.graph import connected_components
from fleetlens.operators.latest import current_bookings, latest_version, latest_version_where
from fleetlens.operators.ranking import count_worse, quintile_score
from fleetlens.sources.tables import Sources


def test_latest_version_where_equals_filter_after_latest(spark, odd_dir):
    feed = Sources(spark, odd_dir).reservations
    day = F.to_date("pickup_datetime") == F.lit(dt.date(2026, 6, 25))
    fast = {r.reservation_id: r.updated_at for r in
            latest_version_where(feed, "reservation_id", "updated_at", day).collect()}
    slow = {r.reservation_id: r.updated_at for r in current_bookings(feed).filter(day).collect()}
    assert fast == slow and fast


def test_latest_version_keeps_one_row_per_key(spark):
    # Made-up versions: key 1 has a repeated latest version, key 2 has a null version time.
    rows = [(1, 1, "a"), (1, 3, "c"), (1, 3, "c"), (1, 2, "b"), (2, None, "x"), (2, 5, "y"), (3, 7, "z")]
    df = spark.createDataFrame(rows, "k long, v long, s string")
    got = sorted((r.k, r.v, r.s) for r in latest_version(df, "k", "v").collect())
    assert got == [(1, 3, "c"), (2, 5, "y"), (3, 7, "z")]


def test_count_worse_matches_brute_force(spark):
    # Made-up values with ties and a null.
    values = [5, 3, 3, 9, 1, 5, 5, None, 7, 3, 0, 9]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = {r.id: (r.w, r.w_population) for r in count_worse(df, "v", "smaller", out="w", partitions=3).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is None:
            assert got[i] == (None, None)
        else:
            assert got[i] == (sum(1 for u in present if u < v), len(present))
    got = {r.id: r.w for r in count_worse(df, "v", "larger", out="w", partitions=4).collect()}
    for i, v in enumerate(values):
        if v is not None:
            assert got[i] == sum(1 for u in present if u > v)


def test_quintile_score_bounds(spark):
    df = spark.createDataFrame([(r, 10) for r in range(10)], "w long, n long")
    scores = [r[0] for r in df.select(quintile_score("w", "n")).collect()]
    assert scores == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_connected_components_follow_chains(spark):
    # Made-up graph: 1-2 share a key, 2-3 share another, 4 alone, 5-6 share a key.
    edges = spark.createDataFrame(
        [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (5, "c"), (6, "c"), (4, "d")], "id long, key string")
    ids = spark.createDataFrame([(i,) for i in range(1, 8)], "id long")
    got = {r.id: r.component for r in connected_components(ids, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7}
