WITH b AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
),
f AS (
    SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1
),
months AS (
    SELECT strftime(m, '%Y-%m') AS mes, strftime(m - INTERVAL 1 MONTH, '%Y-%m') AS before
    FROM (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS m)
),
bm AS (
    SELECT strftime(pickup_datetime, '%Y-%m') AS mes, count(*) AS n, count(*) FILTER (status = 'no_show') AS ns,
        count(DISTINCT customer_id) AS c, sum(total_amount) AS v, avg(total_amount::DOUBLE) AS t, avg(rental_days) AS d
    FROM b GROUP BY 1
),
fm AS (
    SELECT strftime(arrival_datetime, '%Y-%m') AS mes, count(*) AS n, count(*) FILTER (status = 'delayed') AS d, sum(passengers_actual) AS p
    FROM f GROUP BY 1
),
found AS (
    SELECT 'total_reservations' AS measure, mes, n::DOUBLE AS value FROM bm
    UNION ALL SELECT 'no_shows', mes, ns FROM bm
    UNION ALL SELECT 'unique_customers', mes, c FROM bm
    UNION ALL SELECT 'no_show_pct', mes, 100.0 * ns::DOUBLE / n FROM bm
    UNION ALL SELECT 'total_revenue', mes, v FROM bm
    UNION ALL SELECT 'avg_ticket', mes, t FROM bm
    UNION ALL SELECT 'avg_rental_days', mes, d FROM bm
    UNION ALL SELECT 'total_flights', mes, n FROM fm
    UNION ALL SELECT 'delay_pct', mes, 100.0 * d::DOUBLE / n FROM fm
    UNION ALL SELECT 'total_passengers', mes, p FROM fm
),
measures(measure, nothing) AS (
    VALUES ('total_reservations', 0.0::DOUBLE), ('no_shows', 0.0), ('unique_customers', 0.0), ('no_show_pct', 0.0), ('total_revenue', NULL),
        ('avg_ticket', NULL), ('avg_rental_days', NULL), ('total_flights', 0.0), ('delay_pct', 0.0), ('total_passengers', NULL)
),
both_months AS (
    SELECT m.measure, months.mes, coalesce(now.value, nothing) AS value, coalesce(then_.value, nothing) AS previous
    FROM measures m CROSS JOIN months
    LEFT JOIN found now ON now.measure = m.measure AND now.mes = months.mes
    LEFT JOIN found then_ ON then_.measure = m.measure AND then_.mes = months.before
)
SELECT measure, mes, value, previous,
    CASE WHEN previous IS NULL OR previous = 0 THEN 0.0 ELSE (coalesce(value, 0) - previous) / previous END AS change
FROM both_months
