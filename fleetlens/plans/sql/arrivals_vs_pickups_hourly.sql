WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), fcur AS (
    SELECT * FROM flights
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
), a AS (
    SELECT date_trunc('hour', arrival_datetime) AS h, count(*) AS arrivals, coalesce(sum(passengers_actual), 0) AS pax
    FROM fcur WHERE status <> 'cancelled' GROUP BY 1
), p AS (
    SELECT date_trunc('hour', pickup_datetime) AS h, count(*) AS pickups
    FROM cur WHERE status IN ('activa', 'completada') GROUP BY 1
)
SELECT CAST(coalesce(a.h, p.h) AS TIMESTAMP) AS hour_start, CAST(coalesce(a.arrivals, 0) AS BIGINT) AS arrivals,
       CAST(coalesce(a.pax, 0) AS BIGINT) AS passengers, CAST(coalesce(p.pickups, 0) AS BIGINT) AS pickups
FROM a FULL OUTER JOIN p ON a.h = p.h
