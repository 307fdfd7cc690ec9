WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
)
SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS bookings,
       coalesce(100.0 * count(*) FILTER (WHERE status = 'no_show') / nullif(count(*), 0), 0) AS no_show_pct,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_ticket
FROM cur
