-- uses: metro_readings
WITH readings AS (
    SELECT loc_bin, status, timezone('UTC', datetime)::DATE AS since,
           lead(since, 1, DATE 'infinity') OVER (PARTITION BY prop_id ORDER BY datetime, row_no) AS until
    FROM metro_readings
    WHERE status IS NOT NULL
), grid AS (
    SELECT unnest((SELECT list(DISTINCT since) FROM readings)) AS obs_date, loc_bin
    FROM (SELECT DISTINCT loc_bin FROM readings)
)
SELECT obs_date, g.loc_bin,
       count(*) FILTER (status = 'For Sale') AS n_for_sale, count(*) FILTER (status = 'Pending') AS n_pending
FROM grid g LEFT JOIN readings r ON g.loc_bin = r.loc_bin AND since <= obs_date AND obs_date < until
GROUP BY obs_date, g.loc_bin
