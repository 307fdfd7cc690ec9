WITH cur AS (
    SELECT * FROM reservations
    WHERE reservation_id IS NOT NULL AND brand_id IS NOT NULL AND customer_id IS NOT NULL AND category_id IS NOT NULL
      AND pickup_datetime IS NOT NULL AND return_datetime IS NOT NULL AND rental_days BETWEEN 1 AND 7
      AND daily_rate_applied IS NOT NULL AND status IN ('activa', 'completada', 'no_show', 'cancelada')
      AND created_at IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), fcur AS (
    SELECT * FROM flights
    WHERE flight_id IS NOT NULL AND airline_id IS NOT NULL AND flight_number IS NOT NULL AND origin IS NOT NULL
      AND arrival_datetime IS NOT NULL AND is_international IS NOT NULL AND passengers_estimated IS NOT NULL
      AND status IN ('on_time', 'delayed', 'cancelled') AND reported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
), branded AS (
    SELECT * FROM cur JOIN brands USING (brand_id)
)
SELECT 'daily_game_plan' AS report_name, count(*) AS rows, count(*) AS items
FROM branded JOIN (SELECT DISTINCT customer_id FROM customers) USING (customer_id) JOIN vehicle_categories USING (category_id)
WHERE status = 'activa' AND CAST(pickup_datetime AS DATE) = DATE '2026-06-25'
UNION ALL
SELECT 'no_show_by_brand_month', count(DISTINCT (brand_name, strftime(pickup_datetime, '%Y-%m'))), count(*) FROM branded
UNION ALL
SELECT 'pickup_peak_hours', count(DISTINCT (hour(pickup_datetime), brand_name)), count(*)
FROM branded WHERE status IN ('activa', 'completada')
UNION ALL
SELECT 'daily_kpis', count(DISTINCT CAST(pickup_datetime AS DATE)), count(*) FROM cur
UNION ALL
SELECT 'agency_profitability', count(DISTINCT (agency_name, commission_pct)), count(*) FROM cur JOIN agencies USING (agency_id)
UNION ALL
SELECT 'daily_flight_flow', count(DISTINCT CAST(arrival_datetime AS DATE)), count(*) FROM fcur
UNION ALL
SELECT 'group_comparison', count(DISTINCT brand_group), count(*) FROM branded
