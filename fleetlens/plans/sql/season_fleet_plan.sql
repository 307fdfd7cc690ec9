WITH b AS (
    SELECT category_id, pickup_datetime AS p, return_datetime AS r FROM (
        SELECT * FROM reservations QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
    ) WHERE status IN ('activa', 'completada')
),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS date),
grid AS (
    SELECT date, category_id, category_name, CASE WHEN month(date) IN (1, 7, 8, 12) THEN 'High' ELSE 'Low' END AS season FROM days, vehicle_categories
),
-- The number of vehicles out is highest at midnight or at some pickup.
moments AS (SELECT category_id, CAST(date AS TIMESTAMP) AS t FROM grid UNION SELECT category_id, p FROM b),
out_at AS (
    SELECT m.category_id, CAST(m.t AS DATE) AS date, m.t, count(b.p) AS n
    FROM moments m LEFT JOIN b ON b.category_id = m.category_id AND b.p <= m.t AND m.t < b.r GROUP BY ALL
),
peaks AS (SELECT grid.*, max(n) AS peak FROM grid JOIN out_at USING (category_id, date) GROUP BY ALL),
needs AS (
    SELECT category_id, category_name, season, max(peak) AS max_peak,
        list_sort(list(peak))[CAST(ceil(count(*) * 95 / 100.0) AS BIGINT)] AS needed
    FROM peaks GROUP BY ALL
),
lots AS (
    SELECT lot_id, category_id, arg_max(vehicles, valid_from) AS vehicles FROM fleet_inventory WHERE valid_from <= DATE '2026-06-30' GROUP BY ALL
),
owned AS (SELECT category_id, sum(vehicles)::BIGINT AS fleet FROM lots GROUP BY ALL)
SELECT category_id, category_name, season, needed, max_peak, coalesce(fleet, 0) AS fleet, needed - coalesce(fleet, 0) AS shortage
FROM needs LEFT JOIN owned USING (category_id)
