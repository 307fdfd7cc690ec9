WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), p AS (
    SELECT c.reservation_id, c.category_id, c.rental_days, c.total_amount,
           CAST(round(v.daily_rate * c.rental_days * 1.13, 2) AS DECIMAL(12,2)) AS expected_amount
    FROM cur c LEFT JOIN vehicle_categories v USING (category_id)
)
SELECT *, CAST(total_amount - expected_amount AS DECIMAL(13,2)) AS difference FROM p
WHERE total_amount IS NULL OR expected_amount IS NULL OR total_amount <> expected_amount
