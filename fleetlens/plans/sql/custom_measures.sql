WITH b AS (
    SELECT r.*, brand_group, brand_name, strftime(pickup_datetime, '%Y-%m') AS mes
    FROM (SELECT * FROM reservations QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1) r
    LEFT JOIN brands USING (brand_id)
),
f AS (
    SELECT r.*, airline_name, strftime(arrival_datetime, '%Y-%m') AS mes
    FROM (SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC) = 1) r
    LEFT JOIN airlines USING (airline_id)
),
-- The group's own figures under each member; by brand group the filter replaces the member.
g AS (
    SELECT 'brand_group' AS breakdown, m.member, s.* FROM (SELECT DISTINCT brand_group AS member FROM b) m,
        (SELECT count(*) n, count(*) FILTER (status = 'no_show') ns, sum(total_amount) v, sum(total_amount) FILTER (status = 'no_show') loss
         FROM b WHERE brand_group = 'Meridia Holdings') s
    UNION ALL
    SELECT 'brand_name', brand_name, count(*), count(*) FILTER (status = 'no_show'), sum(total_amount), sum(total_amount) FILTER (status = 'no_show')
    FROM b WHERE brand_group = 'Meridia Holdings' GROUP BY 2
    UNION ALL
    SELECT 'mes', mes, count(*), count(*) FILTER (status = 'no_show'), sum(total_amount), sum(total_amount) FILTER (status = 'no_show')
    FROM b WHERE brand_group = 'Meridia Holdings' GROUP BY 2
),
every AS (
    SELECT 'brand_group' AS breakdown, brand_group AS member, sum(total_amount) AS r FROM b GROUP BY 2
    UNION ALL SELECT 'brand_name', brand_name, sum(total_amount) FROM b GROUP BY 2
    UNION ALL SELECT 'mes', mes, sum(total_amount) FROM b GROUP BY 2
),
joined AS (
    SELECT e.breakdown, e.member, r, n, ns, v, loss
    FROM every e LEFT JOIN g ON g.breakdown = e.breakdown AND g.member IS NOT DISTINCT FROM e.member
),
flown AS (
    SELECT 'airline_name' AS breakdown, airline_name AS member, sum(passengers_actual) AS p, sum(passengers_actual) FILTER (status = 'delayed') AS late
    FROM f GROUP BY 2
    UNION ALL SELECT 'mes', mes, sum(passengers_actual), sum(passengers_actual) FILTER (status = 'delayed') FROM f GROUP BY 2
)
SELECT breakdown, member, 'revenue_vs_group' AS measure, coalesce(100.0 * r::DOUBLE / nullif(v::DOUBLE, 0), 0) AS value FROM joined
UNION ALL SELECT breakdown, member, 'group_no_show_pct', coalesce(100.0 * ns::DOUBLE / nullif(n::DOUBLE, 0), 0) FROM joined
UNION ALL SELECT breakdown, member, 'group_loss_pct', coalesce(100.0 * loss::DOUBLE / nullif(v::DOUBLE, 0), 0) FROM joined
UNION ALL SELECT breakdown, member, 'delayed_passengers_pct', coalesce(100.0 * late::DOUBLE / nullif(p::DOUBLE, 0), 0) FROM flown
