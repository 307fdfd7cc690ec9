WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
)
SELECT CAST(count(*) FILTER (WHERE status = 'no_show') AS BIGINT) AS no_shows,
       CAST(sum(total_amount) FILTER (WHERE status = 'no_show') AS DECIMAL(22,2)) AS loss
FROM cur
