WITH fcur AS (
    SELECT * FROM flights
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
)
SELECT a.airline_name, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE f.status = 'delayed') AS BIGINT) AS delayed,
       100.0 * count(*) FILTER (WHERE f.status = 'delayed') / count(*) AS delay_pct
FROM fcur f JOIN airlines a USING (airline_id) GROUP BY 1
