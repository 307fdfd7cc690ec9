WITH RECURSIVE ccur AS (
    SELECT * FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), keys AS (
    SELECT customer_id, 'e:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k
    FROM ccur WHERE length(regexp_replace(email, '^\s+|\s+$', '', 'g')) > 0
    UNION
    SELECT customer_id, 'p:' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 8)
    FROM ccur WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 8
), edges AS (
    SELECT a.customer_id AS src, b.customer_id AS dst FROM keys a JOIN keys b ON a.k = b.k
), reach(src, dst) AS (
    SELECT customer_id, customer_id FROM ccur
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
), person AS (
    SELECT src AS customer_id, min(dst) AS person_id FROM reach GROUP BY 1
)
SELECT customer_id, person_id, CAST(count(*) OVER (PARTITION BY person_id) AS BIGINT) AS group_size FROM person
