WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), g AS (
    SELECT CAST(hour(c.pickup_datetime) AS INTEGER) AS hora, b.brand_name,
           count(*) AS n, sum(c.total_amount) AS amt, count(c.total_amount) AS amt_n
    FROM cur c JOIN brands b ON c.brand_id = b.brand_id
    WHERE c.status IN ('activa', 'completada')
    GROUP BY ALL
)
SELECT hora, brand_name, CAST(n AS BIGINT) AS reservas,
       CAST(CAST(sign(amt) * ((2 * abs(CAST(amt * 100 AS HUGEINT)) * 100 + 100 * amt_n) // (200 * amt_n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(16,2)) AS ticket_promedio
FROM g
ORDER BY hora, brand_name
