WITH b AS (
    SELECT * FROM reservations QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS date),
grid AS (SELECT date, category_id, category_name FROM days, vehicle_categories),
rented AS (
    SELECT date, category_id, count(*) AS on_rent
    FROM days JOIN b ON pickup_datetime < date + INTERVAL 1 DAY AND return_datetime > date
    WHERE status IN ('activa', 'completada') GROUP BY ALL
),
lots AS (
    SELECT date, lot_id, category_id, arg_max(vehicles, valid_from) AS vehicles
    FROM days JOIN fleet_inventory ON valid_from <= date GROUP BY ALL
),
owned AS (SELECT date, category_id, sum(vehicles)::BIGINT AS fleet FROM lots GROUP BY ALL)
SELECT date, category_id, category_name, CASE WHEN month(date) IN (1, 7, 8, 12) THEN 'High' ELSE 'Low' END AS season,
    coalesce(on_rent, 0) AS on_rent, coalesce(fleet, 0) AS fleet, coalesce(on_rent, 0)::DOUBLE / nullif(coalesce(fleet, 0), 0) AS utilization
FROM grid LEFT JOIN rented USING (date, category_id) LEFT JOIN owned USING (date, category_id)
