WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), fcur AS (
    SELECT * FROM flights
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
), ccur AS (
    SELECT * FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT 'daily_game_plan' AS report_name, CAST(count(*) AS BIGINT) AS rows
FROM cur r JOIN brands USING (brand_id) JOIN ccur USING (customer_id) JOIN vehicle_categories USING (category_id)
WHERE r.status = 'activa' AND CAST(r.pickup_datetime AS DATE) = DATE '2026-06-25'
UNION ALL
SELECT 'no_show_by_brand_month', count(DISTINCT (b.brand_name, strftime(r.pickup_datetime, '%Y-%m')))
FROM cur r JOIN brands b USING (brand_id)
UNION ALL
SELECT 'pickup_peak_hours', count(DISTINCT (hour(r.pickup_datetime), b.brand_name))
FROM cur r JOIN brands b USING (brand_id) WHERE r.status IN ('activa', 'completada')
UNION ALL
SELECT 'daily_kpis', count(DISTINCT CAST(pickup_datetime AS DATE)) FROM cur
UNION ALL
SELECT 'agency_profitability', count(DISTINCT (a.agency_name, a.commission_pct)) FROM cur r JOIN agencies a USING (agency_id)
UNION ALL
SELECT 'daily_flight_flow', count(DISTINCT CAST(arrival_datetime AS DATE)) FROM fcur
UNION ALL
SELECT 'group_comparison', count(DISTINCT b.brand_group) FROM cur r JOIN brands b USING (brand_id)
