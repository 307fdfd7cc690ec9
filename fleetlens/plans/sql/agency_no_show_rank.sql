WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), r AS (SELECT agency_id, count(*) AS n, count(*) FILTER (WHERE status = 'no_show') AS ns FROM cur GROUP BY 1),
j AS (SELECT a.agency_name, coalesce(100.0 * r.ns / nullif(r.n, 0), 0) AS pct FROM agencies a LEFT JOIN r USING (agency_id))
SELECT agency_name, pct AS no_show_pct, CAST(rank() OVER (ORDER BY pct DESC) AS INTEGER) AS no_show_rank FROM j
