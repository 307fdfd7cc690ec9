WITH kept AS (
    SELECT * FROM reservations
    WHERE updated_at <= CAST(CAST(pickup_datetime AS DATE) + 11 AS TIMESTAMP)
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
)
SELECT CAST(pickup_datetime AS DATE) AS date, CAST(count(*) AS BIGINT) AS bookings,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM kept GROUP BY 1
