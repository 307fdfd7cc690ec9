WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), g AS (
    SELECT customer_id, count(*) FILTER (WHERE status = 'no_show') AS ns, count(*) AS n,
           max(pickup_datetime) FILTER (WHERE status = 'no_show') AS last_ns
    FROM cur GROUP BY 1
)
SELECT customer_id, CAST(ns AS BIGINT) AS no_shows, CAST(n AS BIGINT) AS bookings, 100.0 * ns / n AS no_show_pct,
       last_ns AS last_no_show
FROM g WHERE ns >= 3
