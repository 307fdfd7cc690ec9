WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
)
SELECT strftime(pickup_datetime, '%Y-%m') AS mes, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(count(DISTINCT pickup_datetime) AS BIGINT) AS slots,
       coalesce(CAST(sum(total_amount) AS DOUBLE) / count(DISTINCT pickup_datetime), 0) AS avg_daily_revenue
FROM cur GROUP BY 1
