SELECT * FROM flights
WHERE flight_id IS NOT NULL AND airline_id IS NOT NULL AND flight_number IS NOT NULL AND origin IS NOT NULL
  AND arrival_datetime IS NOT NULL AND is_international IS NOT NULL AND passengers_estimated IS NOT NULL
  AND status IN ('on_time', 'delayed', 'cancelled') AND reported_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
