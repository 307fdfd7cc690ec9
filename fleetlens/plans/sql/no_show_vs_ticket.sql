WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), p AS (
    SELECT a.agency_name,
           100.0 * count(*) FILTER (WHERE c.status = 'no_show') / count(*) AS no_show_pct,
           CAST(sum(c.total_amount) AS DOUBLE) / count(c.total_amount) AS avg_ticket
    FROM cur c JOIN agencies a USING (agency_id) GROUP BY 1
), k AS (
    SELECT count(avg_ticket) AS n,
           covar_pop(no_show_pct, avg_ticket) / nullif(stddev_pop(no_show_pct) * stddev_pop(avg_ticket), 0) AS r
    FROM p WHERE avg_ticket IS NOT NULL AND no_show_pct IS NOT NULL
)
SELECT p.agency_name, p.no_show_pct, p.avg_ticket, CASE WHEN k.n >= 2 THEN k.r END AS correlation
FROM p, k
