"""Physical plans: no Python UDF or Cartesian nodes, single-partition steps only over bounded rows,
and one scan of the fact per report."""

from __future__ import annotations

import re

import pytest

from fleetlens import jobs

READ_ONLY = [
    "no_show_by_brand_month", "pickup_peak_hours", "daily_kpis", "agency_profitability", "daily_flight_flow",
    "group_comparison", "daily_game_plan", "kpi_cards", "revenue_trend", "no_show_daily", "brand_mix",
    "hourly_volume", "hourly_heatmap", "vehicle_mix", "agency_revenue", "no_show_weekly", "no_show_by_brand",
    "no_show_by_agency", "loss_impact", "no_show_vs_ticket", "brand_share_in_group", "international_share",
    "delay_by_airline", "passenger_volume", "channel_mix_by_month", "airline_on_time_ranking",
    "flight_delay_by_origin", "arrivals_vs_pickups_hourly", "no_show_by_customer_type",
    "avg_daily_revenue_by_month", "month_to_date_daily", "bookings_vs_previous_month", "daily_occupancy_by_month",
    "group_measures_by_month", "kpi_labels_by_month", "brand_revenue_rank", "agency_no_show_rank",
    "brand_revenue_month_over_month", "kpi_target_scorecard", "season_weekend_summary", "customer_value_summary",
    "repeat_no_show_customers", "duplicate_booking_candidates", "customer_booking_overlaps", "fleet_on_rent_daily",
    "booking_lead_time_profile", "late_row_report", "status_transition_counts", "data_quality_report",
    "price_check_reservations", "refresh_customer_flags", "load_summary", "approx_unique_customers_by_month",
    "approx_ticket_percentiles_by_brand", "approx_top_customers", "customer_rfm_scores",
]

# Queries whose single-partition steps see one row per partition, per lookup member or per month.
BOUNDED_SINGLE_PARTITION = {
    "kpi_cards", "brand_mix", "loss_impact", "no_show_vs_ticket", "international_share", "brand_revenue_rank",
    "agency_no_show_rank", "kpi_target_scorecard", "data_quality_report", "load_summary",
    # One sketch of fixed size per partition.
    "approx_top_customers",
    # Prefix sums over one total per range partition.
    "customer_rfm_scores",
}


def _plan(spark, name, data_dir):
    return getattr(jobs, name)(spark, data_dir)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_shape(spark, small_dir, name):
    plan = _plan(spark, name, small_dir)
    for node in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan


@pytest.mark.parametrize("name,fact", [
    ("no_show_by_brand_month", "reservations"), ("pickup_peak_hours", "reservations"), ("daily_kpis", "reservations"),
    ("agency_profitability", "reservations"), ("daily_flight_flow", "flights"), ("group_comparison", "reservations"),
])
def test_reports_scan_their_fact_once_with_pruned_columns(spark, small_dir, name, fact):
    plan = _plan(spark, name, small_dir)
    scans = re.findall(rf"FileScan parquet \[([^\]]*)\][^\n]*{fact}\.parquet", plan)
    assert len(scans) == 1
    assert "special_requests" not in scans[0] and "gate" not in scans[0]
