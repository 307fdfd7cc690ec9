WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), cal AS (
    SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-01-01', DATE '2026-07-31', INTERVAL 1 DAY) t(d)
), c2 AS (
    SELECT date, CASE WHEN month(date) IN (1, 7, 8, 12) THEN 'High' ELSE 'Low' END AS season,
           isodow(date) >= 6 AS is_weekend FROM cal
), d AS (
    SELECT CAST(pickup_datetime AS DATE) AS date, count(*) AS n, sum(total_amount) AS amt,
           count(*) FILTER (WHERE status = 'no_show') AS ns
    FROM cur GROUP BY 1
), g AS (
    SELECT season, is_weekend, count(*) AS days, coalesce(sum(n), 0) AS n, sum(amt) AS amt, coalesce(sum(ns), 0) AS ns
    FROM c2 LEFT JOIN d USING (date) GROUP BY 1, 2
)
SELECT season, is_weekend, CAST(days AS BIGINT) AS calendar_days, CAST(n AS BIGINT) AS bookings,
       CAST(n AS DOUBLE) / days AS bookings_per_day, CAST(amt AS DECIMAL(22,2)) AS revenue,
       coalesce(100.0 * ns / nullif(n, 0), 0) AS no_show_pct
FROM g
