WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
)
SELECT CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS day_of_week, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS bookings
FROM cur GROUP BY 1, 2
