WITH v AS (
    SELECT DISTINCT ON (customer_id, updated_at) customer_id, updated_at, email, phone, is_vip, is_corporate
    FROM customers
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current,
       email, phone, is_vip, is_corporate
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
