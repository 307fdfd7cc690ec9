SELECT 'brands' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM brands
UNION ALL SELECT 'vehicle_categories', count(*) FROM vehicle_categories
UNION ALL SELECT 'agencies', count(*) FROM agencies
UNION ALL SELECT 'airlines', count(*) FROM airlines
