WITH fcur AS (
    SELECT * FROM flights
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
), g AS (SELECT is_international, count(*) AS n FROM fcur GROUP BY 1)
SELECT is_international, CAST(n AS BIGINT) AS flights, CAST(n AS DOUBLE) / sum(n) OVER () AS share FROM g
