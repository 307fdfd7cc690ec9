SELECT 'fact_reservations' AS table_name, CAST(count(DISTINCT reservation_id) AS BIGINT) AS rows FROM reservations
UNION ALL SELECT 'fact_flights', count(DISTINCT flight_id) FROM flights
UNION ALL SELECT 'dim_customers', count(DISTINCT customer_id) FROM customers
UNION ALL SELECT 'dim_brands', count(*) FROM brands
UNION ALL SELECT 'dim_vehicle_categories', count(*) FROM vehicle_categories
UNION ALL SELECT 'dim_agencies', count(*) FROM agencies
UNION ALL SELECT 'dim_airlines', count(*) FROM airlines
UNION ALL SELECT 'dim_calendar', CAST(DATE '2026-07-30' - DATE '2025-01-01' + 1 AS BIGINT)
