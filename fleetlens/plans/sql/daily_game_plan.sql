WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), cust AS (
    SELECT * FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT CAST(row_number() OVER (PARTITION BY b.brand_name ORDER BY r.pickup_datetime, r.reservation_id) AS INTEGER) AS letra,
       r.reservation_id,
       b.brand_name || ' //' AS marca,
       CASE WHEN c.is_vip THEN '* MAIN VIP*'
            WHEN a.agency_name = 'Voyalo' THEN '* VOYALO*'
            WHEN c.is_corporate THEN '* CORPORATE*'
            ELSE '' END AS tipo_vip,
       c.first_name || ' ' || c.last_name AS cliente,
       strftime(r.pickup_datetime, '%H:%M') AS hora_recogida,
       v.category_name AS tipo_vehiculo,
       r.rental_days AS dias,
       r.total_amount AS monto
FROM cur r
JOIN brands b ON r.brand_id = b.brand_id
JOIN cust c ON r.customer_id = c.customer_id
JOIN vehicle_categories v ON r.category_id = v.category_id
LEFT JOIN agencies a ON r.agency_id = a.agency_id
WHERE r.status = 'activa' AND CAST(r.pickup_datetime AS DATE) = DATE '2026-06-25'
ORDER BY b.brand_name, r.pickup_datetime, r.reservation_id
