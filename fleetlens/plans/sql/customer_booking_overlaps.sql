WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), ccur AS (
    SELECT * FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), live AS (
    SELECT c.* FROM cur c JOIN ccur k ON c.customer_id = k.customer_id AND k.is_corporate = false
    WHERE c.status IN ('activa', 'completada')
)
SELECT a.customer_id, a.reservation_id AS reservation_id_a, b.reservation_id AS reservation_id_b,
       greatest(a.pickup_datetime, b.pickup_datetime) AS overlap_start,
       least(a.return_datetime, b.return_datetime) AS overlap_end
FROM live a JOIN live b ON a.customer_id = b.customer_id AND a.reservation_id < b.reservation_id
WHERE a.pickup_datetime < b.return_datetime AND b.pickup_datetime < a.return_datetime
