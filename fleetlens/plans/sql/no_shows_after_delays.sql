WITH b AS (
    SELECT * FROM reservations QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
),
f AS (
    SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
),
seen AS (
    SELECT reservation_id, any_value(b.pickup_datetime) AS p, any_value(b.status) AS status, count(flight_id) AS n, count(*) FILTER (f.status = 'delayed') AS late
    FROM b LEFT JOIN f ON arrival_datetime > pickup_datetime - INTERVAL 3 HOUR AND arrival_datetime <= pickup_datetime
    GROUP BY reservation_id
)
SELECT hour(p)::INT AS hour, CASE WHEN n = 0 THEN 'none' WHEN 100 * late >= 20 * n THEN 'delayed' ELSE 'normal' END AS arrivals,
    count(*) AS bookings, count(*) FILTER (status = 'no_show') AS no_shows, 100.0 * count(*) FILTER (status = 'no_show')::DOUBLE / count(*) AS no_show_pct
FROM seen GROUP BY 1, 2
