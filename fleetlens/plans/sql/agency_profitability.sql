WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), g AS (
    SELECT a.agency_name, a.commission_pct,
           count(*) AS n, sum(c.total_amount) AS amt, count(c.total_amount) AS amt_n,
           count(*) FILTER (WHERE c.status = 'no_show') AS ns
    FROM cur c JOIN agencies a ON c.agency_id = a.agency_id
    GROUP BY ALL
)
SELECT agency_name, CAST(n AS BIGINT) AS reservas,
       CAST(amt AS DECIMAL(22,2)) AS revenue_bruto,
       CAST(round(amt * commission_pct / 100, 2) AS DECIMAL(22,2)) AS comision,
       CAST(round(amt * (100 - commission_pct) / 100, 2) AS DECIMAL(22,2)) AS revenue_neto,
       CAST(CAST(sign(amt) * ((2 * abs(CAST(amt * 100 AS HUGEINT)) * 100 + 100 * amt_n) // (200 * amt_n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(16,2)) AS ticket_promedio,
       ((2 * ns * 1000 + n) // (2 * n)) / 10.0 AS no_show_pct
FROM g
ORDER BY reservas DESC, agency_name
