WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), live AS (SELECT * FROM cur WHERE status IN ('activa', 'completada')),
days AS (
    SELECT CAST(d AS DATE) AS date FROM range(
        (SELECT min(CAST(pickup_datetime AS DATE)) FROM live),
        (SELECT max(CAST(return_datetime AS DATE)) + 1 FROM live), INTERVAL 1 DAY) t(d)
)
SELECT days.date, l.category_id, v.category_name, CAST(count(*) AS BIGINT) AS on_rent,
       CAST(count(*) FILTER (WHERE CAST(l.pickup_datetime AS DATE) = days.date) AS BIGINT) AS pickups,
       CAST(count(*) FILTER (WHERE CAST(l.return_datetime AS DATE) = days.date) AS BIGINT) AS returns
FROM days JOIN live l ON l.pickup_datetime < days.date + INTERVAL 1 DAY AND l.return_datetime > CAST(days.date AS TIMESTAMP)
LEFT JOIN vehicle_categories v ON v.category_id = l.category_id
GROUP BY 1, 2, 3
