WITH v AS (
    SELECT DISTINCT ON (reservation_id, updated_at) reservation_id, updated_at, status, rental_days, total_amount
    FROM reservations
)
SELECT reservation_id, CAST(row_number() OVER w AS INTEGER) AS version, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current,
       status, rental_days, total_amount
FROM v WINDOW w AS (PARTITION BY reservation_id ORDER BY updated_at)
