WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
)
SELECT customer_id, brand_id, category_id, pickup_datetime,
       CAST(count(DISTINCT reservation_id) AS BIGINT) AS reservations,
       list_sort(list(DISTINCT reservation_id)) AS reservation_ids
FROM cur WHERE status <> 'cancelada'
GROUP BY 1, 2, 3, 4
HAVING count(DISTINCT reservation_id) >= 2
