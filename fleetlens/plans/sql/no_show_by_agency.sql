WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
)
SELECT a.agency_name, CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE c.status = 'no_show') AS BIGINT) AS no_shows,
       100.0 * count(*) FILTER (WHERE c.status = 'no_show') / count(*) AS no_show_pct
FROM cur c JOIN agencies a USING (agency_id) GROUP BY 1
