WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), cal AS (
    SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-01-01', DATE '2026-07-31', INTERVAL 1 DAY) t(d)
), m AS (SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS ms FROM cal),
counts AS (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS ms, count(*) AS n FROM cur GROUP BY 1),
j AS (
    SELECT m.ms, coalesce(c.n, 0) AS r, coalesce(p.n, 0) AS p
    FROM m LEFT JOIN counts c ON c.ms = m.ms LEFT JOIN counts p ON p.ms = CAST(m.ms - INTERVAL 1 MONTH AS DATE)
)
SELECT strftime(ms, '%Y-%m') AS mes, CAST(r AS BIGINT) AS reservations, CAST(p AS BIGINT) AS previous,
       CASE WHEN p = 0 THEN 0.0 ELSE CAST(r - p AS DOUBLE) / p END AS change
FROM j
