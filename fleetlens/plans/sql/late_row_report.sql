SELECT 'reservations' AS feed, strftime(pickup_datetime, '%Y-%m') AS mes, CAST(count(*) AS BIGINT) AS late_rows,
       CAST(count(DISTINCT reservation_id) AS BIGINT) AS late_keys,
       max(epoch_us(updated_at - pickup_datetime)) / 86400000000.0 AS max_delay_days
FROM reservations WHERE updated_at > CAST(CAST(pickup_datetime AS DATE) + 11 AS TIMESTAMP)
GROUP BY 2
UNION ALL
SELECT 'flights', strftime(arrival_datetime, '%Y-%m'), CAST(count(*) AS BIGINT), CAST(count(DISTINCT flight_id) AS BIGINT),
       max(epoch_us(reported_at - arrival_datetime)) / 86400000000.0
FROM flights WHERE reported_at > CAST(CAST(arrival_datetime AS DATE) + 3 AS TIMESTAMP)
GROUP BY 2
