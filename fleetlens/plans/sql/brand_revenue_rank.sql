WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), r AS (SELECT brand_id, sum(total_amount) AS rev FROM cur GROUP BY 1),
j AS (SELECT b.brand_name, CAST(coalesce(r.rev, 0) AS DECIMAL(22,2)) AS revenue FROM brands b LEFT JOIN r USING (brand_id))
SELECT brand_name, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM j
