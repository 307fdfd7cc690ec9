WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), cal AS (
    SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-01-01', DATE '2026-07-31', INTERVAL 1 DAY) t(d)
), m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS ms, count(*) AS days FROM cal GROUP BY 1),
counts AS (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS ms, count(*) AS n FROM cur GROUP BY 1)
SELECT strftime(m.ms, '%Y-%m') AS mes, CAST(coalesce(c.n, 0) AS BIGINT) AS reservations,
       CAST(m.days AS INTEGER) AS calendar_days, CAST(coalesce(c.n, 0) AS DOUBLE) / m.days AS daily_occupancy
FROM m LEFT JOIN counts c USING (ms)
