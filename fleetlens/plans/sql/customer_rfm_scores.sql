WITH cur AS (
    SELECT * FROM reservations
    QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
), g AS (
    SELECT customer_id, date_diff('day', max(CAST(pickup_datetime AS DATE)), DATE '2026-07-01') AS rec,
           count(*) AS freq, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS mon
    FROM cur WHERE status = 'completada' GROUP BY 1
), n AS (SELECT count(*) AS n FROM g)
SELECT g.customer_id, CAST(rec AS INTEGER) AS recency_days, CAST(freq AS BIGINT) AS frequency, mon AS monetary,
       CAST(1 + floor(5 * (SELECT count(*) FROM g h WHERE h.rec > g.rec) / n.n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM g h WHERE h.freq < g.freq) / n.n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM g h WHERE h.mon < g.mon) / n.n) AS INTEGER) AS m_score
FROM g, n
