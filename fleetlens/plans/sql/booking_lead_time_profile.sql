WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), t AS (
    SELECT agency_id, status,
           CASE WHEN created_at > pickup_datetime THEN -1
                ELSE CAST(floor(epoch_us(pickup_datetime - created_at) / 86400000000.0) AS INTEGER) END AS lead_days
    FROM cur
)
SELECT agency_id, lead_days, CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE status = 'no_show') AS BIGINT) AS no_shows,
       100.0 * count(*) FILTER (WHERE status = 'no_show') / count(*) AS no_show_pct
FROM t GROUP BY 1, 2
