WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), g AS (
    SELECT strftime(c.pickup_datetime, '%Y-%m') AS mes,
           sum(c.total_amount) FILTER (WHERE b.brand_group = 'Meridia Holdings') AS ra,
           sum(c.total_amount) FILTER (WHERE b.brand_group = 'Grupo Tálamo') AS rb,
           count(*) FILTER (WHERE b.brand_group = 'Meridia Holdings') AS na,
           count(*) FILTER (WHERE b.brand_group = 'Grupo Tálamo') AS nb,
           count(*) FILTER (WHERE b.brand_group = 'Meridia Holdings' AND c.status = 'no_show') AS nsa,
           count(*) FILTER (WHERE b.brand_group = 'Grupo Tálamo' AND c.status = 'no_show') AS nsb
    FROM cur c LEFT JOIN brands b USING (brand_id) GROUP BY 1
)
SELECT mes, CAST(ra AS DECIMAL(22,2)) AS revenue_a, CAST(rb AS DECIMAL(22,2)) AS revenue_b,
       coalesce(100.0 * nsa / nullif(na, 0), 0) AS no_show_pct_a, coalesce(100.0 * nsb / nullif(nb, 0), 0) AS no_show_pct_b
FROM g
