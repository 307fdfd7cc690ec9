WITH fcur AS (
    SELECT * FROM flights
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
), g AS (
    SELECT strftime(f.arrival_datetime, '%Y-%m') AS mes, a.airline_name, count(*) AS n,
           100.0 * count(*) FILTER (WHERE f.status = 'on_time') / count(*) AS pct
    FROM fcur f JOIN airlines a USING (airline_id) GROUP BY 1, 2
)
SELECT mes, airline_name, CAST(n AS BIGINT) AS flights, pct AS on_time_pct,
       CAST(rank() OVER (PARTITION BY mes ORDER BY pct DESC) AS INTEGER) AS ranking
FROM g
