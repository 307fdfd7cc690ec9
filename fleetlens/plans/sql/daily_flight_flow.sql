WITH cur AS (
    SELECT * FROM flights
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
), g AS (
    SELECT CAST(arrival_datetime AS DATE) AS fecha,
           count(*) AS n,
           count(*) FILTER (WHERE is_international) AS intl,
           count(*) FILTER (WHERE NOT is_international) AS dom,
           sum(passengers_actual) AS pax,
           count(passengers_actual) AS pax_n,
           count(*) FILTER (WHERE status = 'delayed') AS dl
    FROM cur
    GROUP BY ALL
)
SELECT fecha, CAST(n AS BIGINT) AS vuelos_totales, CAST(intl AS BIGINT) AS vuelos_internacionales,
       CAST(dom AS BIGINT) AS vuelos_nacionales, CAST(pax AS BIGINT) AS pasajeros_totales,
       CAST((2 * pax + pax_n) // (2 * pax_n) AS DOUBLE) AS avg_pasajeros,
       CAST(dl AS BIGINT) AS vuelos_retrasados,
       ((2 * dl * 1000 + n) // (2 * n)) / 10.0 AS retraso_pct
FROM g
ORDER BY fecha
