WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), cal AS (
    SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-01-01', DATE '2026-07-31', INTERVAL 1 DAY) t(d)
)
SELECT c.date,
       CAST((SELECT count(*) FROM cur r WHERE CAST(r.pickup_datetime AS DATE) BETWEEN date_trunc('month', c.date) AND c.date) AS BIGINT) AS reservations_mtd,
       CAST((SELECT sum(total_amount) FROM cur r WHERE CAST(r.pickup_datetime AS DATE) BETWEEN date_trunc('month', c.date) AND c.date) AS DECIMAL(22,2)) AS revenue_mtd
FROM cal c
