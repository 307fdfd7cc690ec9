WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), ccur AS (
    SELECT * FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT c.reservation_id, c.customer_id, k.is_vip, k.is_corporate, c.is_vip AS old_is_vip,
       c.is_corporate AS old_is_corporate,
       (k.is_vip IS DISTINCT FROM c.is_vip) OR (k.is_corporate IS DISTINCT FROM c.is_corporate) AS changed
FROM cur c LEFT JOIN ccur k USING (customer_id)
