WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), g AS (
    SELECT CAST(pickup_datetime AS DATE) AS fecha,
           count(*) AS n,
           count(DISTINCT customer_id) AS cu,
           count(*) FILTER (WHERE status = 'no_show') AS ns,
           count(*) FILTER (WHERE status = 'cancelada') AS ca,
           sum(rental_days) AS days,
           sum(total_amount) AS amt,
           count(total_amount) AS amt_n,
           count(*) FILTER (WHERE is_vip) AS vip,
           count(*) FILTER (WHERE is_corporate) AS corp
    FROM cur
    GROUP BY ALL
)
SELECT fecha, CAST(n AS BIGINT) AS reservas_totales, CAST(cu AS BIGINT) AS clientes_unicos,
       CAST(ns AS BIGINT) AS no_shows, CAST(ca AS BIGINT) AS cancelaciones,
       ((2 * days * 10 + n) // (2 * n)) / 10.0 AS avg_duracion,
       CAST(amt AS DECIMAL(22,2)) AS revenue_total,
       CAST(CAST(sign(amt) * ((2 * abs(CAST(amt * 100 AS HUGEINT)) * 100 + 100 * amt_n) // (200 * amt_n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(16,2)) AS ticket_promedio,
       CAST(vip AS BIGINT) AS reservas_vip, CAST(corp AS BIGINT) AS reservas_corp
FROM g
ORDER BY fecha
