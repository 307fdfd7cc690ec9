WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
)
SELECT CAST(pickup_datetime AS DATE) AS date, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM cur GROUP BY 1
