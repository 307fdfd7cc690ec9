WITH fcur AS (
    SELECT * FROM flights
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
)
SELECT CAST(arrival_datetime AS DATE) AS date, CAST(sum(passengers_estimated) AS BIGINT) AS estimated,
       CAST(sum(passengers_actual) AS BIGINT) AS actual
FROM fcur GROUP BY 1
