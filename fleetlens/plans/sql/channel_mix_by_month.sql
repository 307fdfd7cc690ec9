WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), g AS (
    SELECT strftime(c.pickup_datetime, '%Y-%m') AS mes, a.agency_name, count(*) AS n
    FROM cur c LEFT JOIN agencies a USING (agency_id) GROUP BY 1, 2
)
SELECT mes, agency_name, CAST(n AS BIGINT) AS bookings, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY mes) AS share
FROM g
