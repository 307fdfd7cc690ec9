WITH v AS (
    SELECT DISTINCT ON (reservation_id, updated_at) reservation_id, updated_at, status FROM reservations
), p AS (
    SELECT lag(status) OVER w AS from_status, status AS to_status, lag(updated_at) OVER w AS prev
    FROM v WINDOW w AS (PARTITION BY reservation_id ORDER BY updated_at)
)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions FROM p WHERE prev IS NOT NULL GROUP BY 1, 2
