WITH b AS (
    SELECT * FROM reservations QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
),
f AS (
    SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
),
members AS (
    SELECT 'customer_id' AS ranked_column, 'total_revenue' AS measure, c.customer_id::VARCHAR AS member, coalesce(sum(total_amount), 0)::DOUBLE AS value
    FROM (SELECT DISTINCT customer_id FROM customers) c LEFT JOIN b USING (customer_id) GROUP BY c.customer_id
    UNION ALL
    SELECT 'status', 'total_revenue', status, coalesce(sum(total_amount), 0)::DOUBLE FROM b GROUP BY status
    UNION ALL
    SELECT 'origin', 'delay_pct', origin, 100.0 * count(*) FILTER (status = 'delayed')::DOUBLE / count(*) FROM f GROUP BY origin
)
SELECT *, rank() OVER (PARTITION BY ranked_column, measure ORDER BY value DESC) AS ranking FROM members
