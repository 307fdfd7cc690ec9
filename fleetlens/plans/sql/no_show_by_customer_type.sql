WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), t AS (
    SELECT *, CASE WHEN is_vip THEN 'VIP' WHEN is_corporate THEN 'CORPORATE'
                   WHEN is_vip IS NULL OR is_corporate IS NULL THEN 'UNKNOWN' ELSE 'OTHER' END AS customer_type
    FROM cur
)
SELECT customer_type, CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE status = 'no_show') AS BIGINT) AS no_shows,
       100.0 * count(*) FILTER (WHERE status = 'no_show') / count(*) AS no_show_pct,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM t GROUP BY 1
