WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), g AS (
    SELECT b.brand_name,
           strftime(c.pickup_datetime, '%Y-%m') AS mes,
           count(*) AS n,
           count(*) FILTER (WHERE c.status = 'no_show') AS ns,
           sum(c.total_amount) AS amt,
           count(c.total_amount) AS amt_n,
           sum(c.total_amount) FILTER (WHERE c.status = 'no_show') AS loss
    FROM cur c JOIN brands b ON c.brand_id = b.brand_id
    GROUP BY ALL
)
SELECT brand_name, mes,
       CAST(n AS BIGINT) AS total_reservas,
       CAST(ns AS BIGINT) AS no_shows,
       ((2 * ns * 1000 + n) // (2 * n)) / 10.0 AS no_show_pct,
       CAST(CAST(sign(amt) * ((2 * abs(CAST(amt * 100 AS HUGEINT)) * 100 + 100 * amt_n) // (200 * amt_n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(16,2)) AS avg_ticket,
       CAST(amt AS DECIMAL(22,2)) AS revenue_total,
       CAST(coalesce(loss, 0) AS DECIMAL(22,2)) AS perdida_no_show
FROM g
ORDER BY mes, brand_name
