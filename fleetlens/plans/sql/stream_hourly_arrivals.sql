WITH kept AS (
    SELECT * FROM flights
    WHERE reported_at <= date_trunc('hour', arrival_datetime) + INTERVAL 4 HOUR
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
)
SELECT CAST(date_trunc('hour', arrival_datetime) AS TIMESTAMP) AS hour_start, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled,
       CAST(coalesce(sum(passengers_actual), 0) AS BIGINT) AS passengers
FROM kept GROUP BY 1
