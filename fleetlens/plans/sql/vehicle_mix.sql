WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
)
SELECT v.category_name, b.brand_name, CAST(count(*) AS BIGINT) AS bookings
FROM cur c JOIN vehicle_categories v USING (category_id) JOIN brands b USING (brand_id)
GROUP BY 1, 2
