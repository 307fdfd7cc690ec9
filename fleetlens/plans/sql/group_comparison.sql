WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), g AS (
    SELECT b.brand_group,
           count(*) AS n, sum(c.total_amount) AS amt, count(c.total_amount) AS amt_n,
           sum(c.rental_days) AS days,
           count(*) FILTER (WHERE c.status = 'no_show') AS ns
    FROM cur c JOIN brands b ON c.brand_id = b.brand_id
    GROUP BY ALL
)
SELECT brand_group,
       CAST(CAST(sign(amt) * ((2 * abs(CAST(amt * 100 AS HUGEINT)) * 100 + 100 * amt_n) // (200 * amt_n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(16,2)) AS ticket_promedio,
       ((2 * days * 10 + n) // (2 * n)) / 10.0 AS duracion_promedio,
       CAST(n AS BIGINT) AS total_reservas,
       ((2 * ns * 1000 + n) // (2 * n)) / 10.0 AS no_show_pct,
       CAST(amt AS DECIMAL(22,2)) AS revenue_total
FROM g
ORDER BY revenue_total DESC, brand_group
