WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), g AS (
    SELECT b.brand_name, CAST(date_trunc('month', c.pickup_datetime) AS DATE) AS ms,
           CAST(coalesce(sum(c.total_amount), 0) AS DECIMAL(22,2)) AS revenue
    FROM cur c JOIN brands b USING (brand_id) GROUP BY 1, 2
)
SELECT g.brand_name, strftime(g.ms, '%Y-%m') AS mes, g.revenue, p.revenue AS previous,
       CAST(g.revenue - p.revenue AS DOUBLE) / nullif(CAST(p.revenue AS DOUBLE), 0) AS change
FROM g LEFT JOIN g p ON p.brand_name = g.brand_name AND p.ms = CAST(g.ms - INTERVAL 1 MONTH AS DATE)
