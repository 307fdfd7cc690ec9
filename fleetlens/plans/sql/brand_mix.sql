WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), g AS (
    SELECT b.brand_name, count(*) AS n FROM cur c JOIN brands b USING (brand_id) GROUP BY 1
)
SELECT brand_name, CAST(n AS BIGINT) AS bookings, CAST(n AS DOUBLE) / sum(n) OVER () AS share FROM g
