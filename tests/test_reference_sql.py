"""Every query that has reference SQL must return the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_rows
from fleetlens import jobs
from fleetlens.plans import sql

# Reports whose row order is part of their definition.
ORDERED = {
    "daily_game_plan", "no_show_by_brand_month", "pickup_peak_hours", "daily_kpis",
    "agency_profitability", "daily_flight_flow", "group_comparison",
}


@pytest.mark.parametrize("name", sql.available())
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_reference_sql(spark, name, folder, small_dir, odd_dir):
    data_dir = odd_dir if folder == "odd" else small_dir
    rows = getattr(jobs, name)(spark, data_dir).collect()
    assert_same_rows(rows, duck_rows(sql.load(name), data_dir), ordered=name in ORDERED)
