-- uses: metro_readings
SELECT first(row_no ORDER BY datetime, row_no) AS row_no, prop_id, status, price, loc_bin,
       min(datetime) AS first_seen, max(datetime) AS last_seen, count(*) AS n_readings
FROM metro_readings
WHERE status IS NOT NULL AND prop_type IS NOT NULL
GROUP BY prop_id, status, price, loc_bin
