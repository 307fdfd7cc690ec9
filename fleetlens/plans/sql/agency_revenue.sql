WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
)
SELECT a.agency_name, CAST(sum(c.total_amount) AS DECIMAL(22,2)) AS revenue
FROM cur c JOIN agencies a USING (agency_id) GROUP BY 1
