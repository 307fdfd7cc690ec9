WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), g AS (
    SELECT strftime(pickup_datetime, '%Y-%m') AS mes, count(*) AS n,
           count(*) FILTER (WHERE status = 'no_show') AS ns,
           sum(total_amount) AS r, count(total_amount) AS rn
    FROM cur GROUP BY 1
), f AS (
    SELECT mes, n, ns, r,
           CAST(CAST((2 * ns * 1000 + n) // (2 * n) AS DECIMAL(38,0)) / 10 AS DECIMAL(38,1)) AS p1,
           CAST(CAST(sign(r) * ((2 * abs(CAST(r * 100 AS HUGEINT)) * 100 + 100000000) // 200000000) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS rm,
           CAST(CAST(sign(r) * ((2 * abs(CAST(r * 100 AS HUGEINT)) * 10 + 100000) // 200000) AS DECIMAL(38,0)) / 10 AS DECIMAL(38,1)) AS rk,
           CAST(CAST(sign(r) * ((2 * abs(CAST(r * 100 AS HUGEINT)) * 100 + 100 * rn) // (200 * rn)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS t
    FROM g
)
SELECT mes,
       CASE WHEN ns * 100 <= n * 10 THEN '✅ ' ELSE '⚠️ ' END || CAST(p1 AS VARCHAR) || '%' AS no_show_vs_target,
       CASE WHEN r IS NULL THEN NULL WHEN r >= 1000000 THEN '$' || CAST(rm AS VARCHAR) || 'M'
            ELSE '$' || CAST(rk AS VARCHAR) || 'K' END AS revenue_label,
       CAST(p1 AS VARCHAR) || '%' AS no_show_rate_label,
       '$' || format('{:,.2f}', CAST(t AS DOUBLE)) AS avg_ticket_label
FROM f
