SELECT * FROM reservations
WHERE reservation_id IS NOT NULL AND brand_id IS NOT NULL AND customer_id IS NOT NULL AND category_id IS NOT NULL
  AND pickup_datetime IS NOT NULL AND return_datetime IS NOT NULL AND rental_days BETWEEN 1 AND 7
  AND daily_rate_applied IS NOT NULL AND status IN ('activa', 'completada', 'no_show', 'cancelada')
  AND created_at IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
