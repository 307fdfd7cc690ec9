WITH fcur AS (
    SELECT * FROM flights
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
)
SELECT origin, CAST(hour(arrival_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE status = 'delayed') AS BIGINT) AS delayed,
       100.0 * count(*) FILTER (WHERE status = 'delayed') / count(*) AS delay_pct,
       CAST(sum(passengers_actual) AS BIGINT) AS passengers
FROM fcur GROUP BY 1, 2
