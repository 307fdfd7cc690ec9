WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), fcur AS (
    SELECT * FROM flights
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
), m AS (
    SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS ms, count(*) AS n,
           count(*) FILTER (WHERE status = 'no_show') AS ns, sum(total_amount) AS r,
           count(DISTINCT CAST(pickup_datetime AS DATE)) AS days, sum(rental_days) AS rd
    FROM cur GROUP BY 1
), v AS (
    SELECT m.*, CAST(m.r AS DOUBLE) / m.days AS dr, p.ms IS NOT NULL AS has_prev, CAST(p.r AS DOUBLE) / p.days AS pdr
    FROM m LEFT JOIN m p ON p.ms = CAST(m.ms - INTERVAL 1 MONTH AS DATE)
)
SELECT 'no_show_rate' AS kpi, strftime(ms, '%Y-%m') AS mes, 100.0 * ns / n AS value, 10.0 AS target, 100.0 * ns / n < 10 AS met FROM v
UNION ALL
SELECT 'daily_revenue', strftime(ms, '%Y-%m'), dr, CAST(NULL AS DOUBLE), CASE WHEN has_prev THEN dr > pdr END FROM v
UNION ALL
SELECT 'avg_ticket', strftime(ms, '%Y-%m'), CAST(r AS DOUBLE) / n, 50.0, CAST(r AS DOUBLE) / n >= 50 FROM v
UNION ALL
SELECT 'daily_bookings', strftime(ms, '%Y-%m'), CAST(n AS DOUBLE) / days, 40.0, CAST(n AS DOUBLE) / days >= 40 FROM v
UNION ALL
SELECT 'rental_duration', strftime(ms, '%Y-%m'), CAST(rd AS DOUBLE) / n, 2.5, CAST(rd AS DOUBLE) / n >= 2.5 FROM v
UNION ALL
SELECT 'flight_delays', strftime(arrival_datetime, '%Y-%m'), 100.0 * count(*) FILTER (WHERE status = 'delayed') / count(*), 20.0,
       100.0 * count(*) FILTER (WHERE status = 'delayed') / count(*) < 20
FROM fcur GROUP BY 2
