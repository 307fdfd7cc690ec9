WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE status = 'completada') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE status = 'no_show') AS BIGINT) AS no_shows,
       CAST(count(*) FILTER (WHERE status = 'cancelada') AS BIGINT) AS cancelled,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       CAST(count(DISTINCT brand_id) AS BIGINT) AS brands
FROM cur GROUP BY 1
