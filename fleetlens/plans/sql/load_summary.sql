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
SELECT 'reservations' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE status = 'no_show') AS BIGINT) AS no_shows,
       ((2 * count(*) FILTER (WHERE status = 'no_show') * 10000 + count(*)) // (2 * count(*))) / 100.0 AS no_show_pct
FROM cur
UNION ALL SELECT 'flights', count(*), NULL, NULL FROM fcur
UNION ALL SELECT 'customers', count(*), NULL, NULL FROM ccur
UNION ALL SELECT 'brands', count(*), NULL, NULL FROM brands
UNION ALL SELECT 'vehicle_categories', count(*), NULL, NULL FROM vehicle_categories
UNION ALL SELECT 'agencies', count(*), NULL, NULL FROM agencies
UNION ALL SELECT 'airlines', count(*), NULL, NULL FROM airlines
