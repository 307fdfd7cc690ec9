WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
)
SELECT CAST(date_trunc('week', pickup_datetime) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE status = 'no_show') AS BIGINT) AS no_shows,
       100.0 * count(*) FILTER (WHERE status = 'no_show') / count(*) AS no_show_pct
FROM cur GROUP BY 1
