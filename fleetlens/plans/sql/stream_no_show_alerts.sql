WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), g AS (
    SELECT CAST(c.pickup_datetime AS DATE) AS date, b.brand_name, count(*) AS n,
           count(*) FILTER (WHERE c.status = 'no_show') AS ns
    FROM cur c JOIN brands b USING (brand_id) GROUP BY 1, 2
)
SELECT date, brand_name, CAST(n AS BIGINT) AS bookings, CAST(ns AS BIGINT) AS no_shows, 100.0 * ns / n AS no_show_pct
FROM g WHERE n >= 20 AND 100.0 * ns / n > 10
