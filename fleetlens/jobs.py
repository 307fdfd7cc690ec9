"""Entry points that read a data folder and return one result DataFrame each.

Every function here takes ``(spark, data_dir)``: it reads the raw feeds and
lookups under ``data_dir`` with their declared schemas, derives the current
facts, and hands them to the plan that computes the result. Results are lazy;
callers decide whether to collect, write or stream them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.latest import (
    current_bookings,
    current_customers,
    current_flights,
    latest_version_where,
)
from fleetlens.plans import (
    approximate,
    commissions,
    customers,
    dashboard,
    exchange,
    fleet,
    history,
    ingest,
    measure_reports,
    measures,
    models,
    operations,
    periods,
    quality,
    refresh,
    reports,
)
from fleetlens.session import scratch_path
from fleetlens.streaming import feeds
from fleetlens.sources.tables import Sources


def _src(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(spark, data_dir)


# --- the seven operational reports ------------------------------------------------------------


def daily_game_plan(spark: SparkSession, data_dir: str, as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, data_dir)
    day_bookings = latest_version_where(
        s.reservations, "reservation_id", "updated_at", F.to_date("pickup_datetime") == F.lit(as_of)
    )
    return reports.daily_game_plan(
        day_bookings, s.brands, current_customers(s.customers), s.vehicle_categories, s.agencies, as_of=as_of
    )


def no_show_by_brand_month(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return reports.no_show_by_brand_month(current_bookings(s.reservations), s.brands)


def pickup_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return reports.pickup_peak_hours(current_bookings(s.reservations), s.brands)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return reports.daily_kpis(current_bookings(s.reservations))


def agency_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return reports.agency_profitability(current_bookings(s.reservations), s.agencies)


def daily_flight_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return reports.daily_flight_flow(current_flights(s.flights))


def group_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return reports.group_comparison(current_bookings(s.reservations), s.brands)


# --- dashboard visuals ------------------------------------------------------------------------


def _bookings(spark: SparkSession, data_dir: str):
    s = _src(spark, data_dir)
    return s, current_bookings(s.reservations)


def kpi_cards(spark, data_dir):
    return dashboard.kpi_cards(_bookings(spark, data_dir)[1])


def revenue_trend(spark, data_dir):
    return dashboard.revenue_trend(_bookings(spark, data_dir)[1])


def no_show_daily(spark, data_dir):
    return dashboard.no_show_daily(_bookings(spark, data_dir)[1])


def brand_mix(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return dashboard.brand_mix(b, s.brands)


def hourly_volume(spark, data_dir):
    return dashboard.hourly_volume(_bookings(spark, data_dir)[1])


def hourly_heatmap(spark, data_dir):
    return dashboard.hourly_heatmap(_bookings(spark, data_dir)[1])


def vehicle_mix(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return dashboard.vehicle_mix(b, s.vehicle_categories, s.brands)


def agency_revenue(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return dashboard.agency_revenue(b, s.agencies)


def no_show_weekly(spark, data_dir):
    return dashboard.no_show_weekly(_bookings(spark, data_dir)[1])


def no_show_by_brand(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return dashboard.no_show_by_brand(b, s.brands)


def no_show_by_agency(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return dashboard.no_show_by_agency(b, s.agencies)


def loss_impact(spark, data_dir):
    return dashboard.loss_impact(_bookings(spark, data_dir)[1])


def no_show_vs_ticket(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return dashboard.no_show_vs_ticket(b, s.agencies)


def brand_share_in_group(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return dashboard.brand_share_in_group(b, s.brands)


def international_share(spark, data_dir):
    s = _src(spark, data_dir)
    return dashboard.international_share(current_flights(s.flights))


def delay_by_airline(spark, data_dir):
    s = _src(spark, data_dir)
    return dashboard.delay_by_airline(current_flights(s.flights), s.airlines)


def passenger_volume(spark, data_dir):
    s = _src(spark, data_dir)
    return dashboard.passenger_volume(current_flights(s.flights))


def channel_mix_by_month(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return dashboard.channel_mix_by_month(b, s.agencies)


def airline_on_time_ranking(spark, data_dir):
    s = _src(spark, data_dir)
    return dashboard.airline_on_time_ranking(current_flights(s.flights), s.airlines)


def flight_delay_by_origin(spark, data_dir):
    s = _src(spark, data_dir)
    return dashboard.flight_delay_by_origin(current_flights(s.flights))


def arrivals_vs_pickups_hourly(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return dashboard.arrivals_vs_pickups_hourly(b, current_flights(s.flights))


def no_show_by_customer_type(spark, data_dir):
    return dashboard.no_show_by_customer_type(_bookings(spark, data_dir)[1])


# --- periods, ranks, labels and targets -------------------------------------------------------


def avg_daily_revenue_by_month(spark, data_dir):
    return periods.avg_daily_revenue_by_month(_bookings(spark, data_dir)[1])


def month_to_date_daily(spark, data_dir):
    return periods.month_to_date_daily(spark, _bookings(spark, data_dir)[1])


def bookings_vs_previous_month(spark, data_dir):
    return periods.bookings_vs_previous_month(spark, _bookings(spark, data_dir)[1])


def daily_occupancy_by_month(spark, data_dir):
    return periods.daily_occupancy_by_month(spark, _bookings(spark, data_dir)[1])


def group_measures_by_month(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return periods.group_measures_by_month(b, s.brands)


def kpi_labels_by_month(spark, data_dir):
    return periods.kpi_labels_by_month(_bookings(spark, data_dir)[1])


def brand_revenue_rank(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return periods.brand_revenue_rank(b, s.brands)


def agency_no_show_rank(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return periods.agency_no_show_rank(b, s.agencies)


def brand_revenue_month_over_month(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return periods.brand_revenue_month_over_month(b, s.brands)


def kpi_target_scorecard(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return periods.kpi_target_scorecard(b, current_flights(s.flights))


def season_weekend_summary(spark, data_dir):
    return periods.season_weekend_summary(spark, _bookings(spark, data_dir)[1])


# --- customers, operations and history --------------------------------------------------------


def customer_value_summary(spark, data_dir):
    return customers.customer_value_summary(_bookings(spark, data_dir)[1])


def repeat_no_show_customers(spark, data_dir):
    return customers.repeat_no_show_customers(_bookings(spark, data_dir)[1])


def customer_rfm_scores(spark, data_dir):
    return customers.customer_rfm_scores(_bookings(spark, data_dir)[1])


def duplicate_booking_candidates(spark, data_dir):
    return customers.duplicate_booking_candidates(_bookings(spark, data_dir)[1])


def customer_booking_overlaps(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return customers.customer_booking_overlaps(b, current_customers(s.customers))


def customer_identity_resolution(spark, data_dir):
    s = _src(spark, data_dir)
    return customers.customer_identity_resolution(current_customers(s.customers))


def fleet_on_rent_daily(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return operations.fleet_on_rent_daily(b, s.vehicle_categories)


def booking_lead_time_profile(spark, data_dir):
    return operations.booking_lead_time_profile(_bookings(spark, data_dir)[1])


def fleet_utilization_daily(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return fleet.fleet_utilization_daily(b, s.vehicle_categories, s.table("fleet_inventory"))


def season_fleet_plan(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return fleet.season_fleet_plan(b, s.vehicle_categories, s.table("fleet_inventory"))


def no_shows_after_delays(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return operations.no_shows_after_delays(b, current_flights(s.flights))


def agency_commission_statements(spark, data_dir):
    s = _src(spark, data_dir)
    return commissions.agency_commission_statements(s.reservations, s.agencies)


def late_row_report(spark, data_dir):
    s = _src(spark, data_dir)
    return operations.late_row_report(s.reservations, s.flights)


def reservation_version_history(spark, data_dir):
    """Built incrementally (initial load + monthly merges) in a new folder of the checkpoint root."""
    return history.replay_history(_src(spark, data_dir).reservations, scratch_path(spark, "history"),
                                  "reservation_id", "updated_at", ["status", "rental_days", "total_amount"])


def customer_history_scd2(spark, data_dir):
    """Built incrementally (initial load + monthly merges) in a new folder of the checkpoint root."""
    return history.replay_history(_src(spark, data_dir).customers, scratch_path(spark, "history"),
                                  "customer_id", "updated_at", ["email", "phone", "is_vip", "is_corporate"])


def status_transition_counts(spark, data_dir):
    return history.status_transition_counts(_src(spark, data_dir).reservations)


# --- quality and load checks --------------------------------------------------------------------


def data_quality_report(spark, data_dir):
    s = _src(spark, data_dir)
    return quality.data_quality_report(
        s.reservations, s.flights, s.customers, s.brands, s.vehicle_categories, s.agencies, s.airlines
    )


def price_check_reservations(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return quality.price_check_reservations(b, s.vehicle_categories)


def refresh_customer_flags(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return quality.refresh_customer_flags(b, current_customers(s.customers))


def load_summary(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    lookups = {name: s.table(name) for name in ("brands", "vehicle_categories", "agencies", "airlines")}
    return quality.load_summary(b, current_flights(s.flights), current_customers(s.customers), lookups)


# --- jobs that write: each run writes under a new folder of the session's checkpoint root -----


def ingest_reservations(spark, data_dir):
    out = scratch_path(spark, "ingest")
    ingest.ingest_reservations(_src(spark, data_dir), out)
    return ingest.read_current(spark, out, "reservations")


def ingest_flights(spark, data_dir):
    out = scratch_path(spark, "ingest")
    ingest.ingest_flights(_src(spark, data_dir), out)
    return ingest.read_current(spark, out, "flights")


def ingest_customers(spark, data_dir):
    out = scratch_path(spark, "ingest")
    ingest.ingest_customers(_src(spark, data_dir), out)
    return ingest.read_current(spark, out, "customers")


def load_lookup_tables(spark, data_dir):
    return ingest.load_lookup_tables(_src(spark, data_dir), scratch_path(spark, "lookups"))


def export_star_csv(spark, data_dir):
    return exchange.export_star_csv(spark, data_dir, scratch_path(spark, "export"))


def refresh_reports(spark, data_dir):
    return refresh.refresh_reports(spark, data_dir, scratch_path(spark, "refresh"))


def reports_from_curated(spark, data_dir, as_of=reports.DEFAULT_AS_OF):
    """Load the curated tables from the feeds, then run the reports on those tables alone."""
    sources, curated = _src(spark, data_dir), scratch_path(spark, "curated")
    refresh.load_curated(sources, curated)
    return refresh.reports_from_curated(spark, curated, scratch_path(spark, "reports"), as_of)


def restate_daily_kpis(spark, data_dir):
    return feeds.restate_daily_kpis(spark, data_dir, scratch_path(spark, "restate"))


# --- streaming jobs: each run keeps its state and stream checkpoint in a new folder --------------


def stream_reservation_upserts(spark, data_dir):
    return feeds.stream_reservation_upserts(spark, data_dir, scratch_path(spark, "upserts"))


def stream_hourly_arrivals(spark, data_dir):
    return feeds.stream_hourly_arrivals(spark, data_dir, scratch_path(spark, "arrivals"))


def stream_no_show_alerts(spark, data_dir):
    s = _src(spark, data_dir)
    return feeds.stream_no_show_alerts(spark, data_dir, scratch_path(spark, "alerts"), s.brands)


def stream_daily_revenue(spark, data_dir):
    return feeds.stream_daily_revenue(spark, data_dir, scratch_path(spark, "revenue"))


# --- measures -----------------------------------------------------------------------------------


def evaluate_measures(spark, data_dir):
    """All dashboard measures per calendar month, bookings and flights side by side."""
    star = measures.Star.from_sources(spark, data_dir, materialize=True)
    return measures.evaluate_measures(star, measures.MEASURE_ORDER, by=("year", "month"))


def measures_vs_previous_month(spark, data_dir, names=measure_reports.COMPARED):
    """Each measure per calendar month next to its value of the whole month before."""
    return measure_reports.versus_previous_month(measures.Star.from_sources(spark, data_dir, materialize=True), names)


def custom_measures(spark, data_dir):
    """Measures composed from others by formulas and filters, in every breakdown that their table has."""
    star = measures.Star.from_sources(spark, data_dir, materialize=True)
    return measure_reports.in_breakdowns(star, measure_reports.composed_measures(), measure_reports.BREAKDOWNS)


def rank_any_member(spark, data_dir, pairs=measure_reports.RANKED):
    """All members of a column ranked by a measure, for several such pairs."""
    return measure_reports.ranked_by_measure(measures.Star.from_sources(spark, data_dir, materialize=True), pairs)


# --- approximate aggregates ---------------------------------------------------------------------


def approx_unique_customers_by_month(spark, data_dir):
    return approximate.approx_unique_customers_by_month(_bookings(spark, data_dir)[1])


def approx_ticket_percentiles_by_brand(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return approximate.approx_ticket_percentiles_by_brand(b, s.brands)


def approx_top_customers(spark, data_dir):
    return approximate.approx_top_customers(_bookings(spark, data_dir)[1])


# --- predictive models --------------------------------------------------------------------------


def no_show_risk_scores(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return models.no_show_risk_scores(s.reservations, b, s.agencies, s.vehicle_categories)


def flight_delay_risk(spark, data_dir):
    s = _src(spark, data_dir)
    return models.flight_delay_risk(current_flights(s.flights))


def daily_pickup_forecast(spark, data_dir):
    return models.daily_pickup_forecast(spark, _bookings(spark, data_dir)[1])


def customer_segments(spark, data_dir):
    s, b = _bookings(spark, data_dir)
    return models.customer_segments(b, current_customers(s.customers), s.agencies)
