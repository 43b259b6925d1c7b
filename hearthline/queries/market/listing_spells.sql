-- uses: metro_readings
WITH known AS (
    SELECT *, timezone('UTC', datetime)::DATE AS obs_date, status IN ('For Sale', 'Pending') AS is_open
    FROM metro_readings
    WHERE datetime <= TIMESTAMPTZ '2020-09-07 14:00:00+00'
      AND status IN ('For Sale', 'Pending', 'Sold', 'Defunct', 'Withdrawn', 'Cancelled', 'Expired')
)
SELECT prop_id, loc_bin, min(obs_date) - least(list_date, min(obs_date)) AS first_day,
       coalesce(min(obs_date) FILTER (NOT is_open), DATE '2020-09-07') - least(list_date, min(obs_date)) AS last_day,
       first(status ORDER BY datetime, row_no) FILTER (NOT is_open) AS exit_status
FROM known
GROUP BY prop_id, loc_bin, list_date
HAVING first(is_open ORDER BY datetime, row_no)
