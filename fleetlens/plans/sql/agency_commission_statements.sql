WITH months AS (
    SELECT CAST(unnest(generate_series(
        (SELECT date_trunc('month', least(min(updated_at), min(pickup_datetime))) FROM reservations),
        (SELECT greatest(max(updated_at), max(pickup_datetime)) FROM reservations), INTERVAL 1 MONTH)) AS TIMESTAMP) AS m
),
-- What each close knows of every booking.
known AS (
    SELECT m, r.* FROM months JOIN reservations r ON updated_at < m + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY m, reservation_id ORDER BY updated_at DESC) = 1
),
due AS (
    SELECT m, agency_id, agency_name, sum(coalesce(total_amount, 0) * commission_pct) AS total,
        sum(CASE WHEN pickup_datetime >= m THEN coalesce(total_amount, 0) * commission_pct ELSE 0 END) AS fresh
    FROM known JOIN agencies USING (agency_id) WHERE pickup_datetime < m + INTERVAL 1 MONTH GROUP BY ALL
),
every AS (SELECT m, agency_id, agency_name, coalesce(total, 0) AS total, coalesce(fresh, 0) AS fresh
          FROM (SELECT * FROM months, agencies) LEFT JOIN due USING (m, agency_id, agency_name)),
stated AS (SELECT *, total - coalesce(lag(total) OVER (PARTITION BY agency_id ORDER BY m), 0) AS change FROM every)
SELECT agency_id, agency_name, strftime(m, '%Y-%m') AS mes, CAST(fresh * 0.01 AS DECIMAL(26, 4)) AS new_commission,
    CAST((change - fresh) * 0.01 AS DECIMAL(26, 4)) AS corrections, CAST(change * 0.01 AS DECIMAL(26, 4)) AS total
FROM stated WHERE fresh != 0 OR change - fresh != 0
