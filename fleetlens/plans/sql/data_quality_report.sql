WITH r AS (
    SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reservations)) AS exact_repeat,
           count(*) FILTER (WHERE agency_id IS NULL) AS null_agency,
           count(*) FILTER (WHERE total_amount IS NULL) AS null_amount,
           count(*) FILTER (WHERE is_vip IS NULL OR is_corporate IS NULL) AS null_flags,
           count(*) FILTER (WHERE brand_id NOT IN (SELECT brand_id FROM brands)) AS unknown_brand,
           count(*) FILTER (WHERE category_id NOT IN (SELECT category_id FROM vehicle_categories)) AS unknown_category,
           count(*) FILTER (WHERE agency_id IS NOT NULL AND agency_id NOT IN (SELECT agency_id FROM agencies)) AS unknown_agency,
           count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)) AS unknown_customer,
           count(*) FILTER (WHERE created_at > pickup_datetime) AS created_after_pickup
    FROM reservations
), f AS (
    SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flights)) AS exact_repeat,
           count(*) FILTER (WHERE passengers_actual IS NULL) AS null_passengers_actual,
           count(*) FILTER (WHERE gate IS NULL) AS null_gate,
           count(*) FILTER (WHERE airline_id NOT IN (SELECT airline_id FROM airlines)) AS unknown_airline
    FROM flights
), c AS (
    SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS exact_repeat,
           count(*) FILTER (WHERE email IS NULL) AS null_email,
           count(*) FILTER (WHERE phone IS NULL) AS null_phone,
           count(*) FILTER (WHERE first_name <> regexp_replace(first_name, '^\s+|\s+$', '', 'g')
                               OR last_name <> regexp_replace(last_name, '^\s+|\s+$', '', 'g')) AS untrimmed_name
    FROM customers
)
SELECT 'reservations' AS table_name, rule, CAST(violations AS BIGINT) AS violations FROM (UNPIVOT r ON COLUMNS(*) INTO NAME rule VALUE violations)
UNION ALL
SELECT 'flights', rule, CAST(violations AS BIGINT) FROM (UNPIVOT f ON COLUMNS(*) INTO NAME rule VALUE violations)
UNION ALL
SELECT 'customers', rule, CAST(violations AS BIGINT) FROM (UNPIVOT c ON COLUMNS(*) INTO NAME rule VALUE violations)
