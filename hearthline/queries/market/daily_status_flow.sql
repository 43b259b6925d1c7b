-- uses: dated_events
SELECT obs_date, status, count(*) AS n, sum(direction)::BIGINT AS signed_n,
       CASE WHEN count(*) OVER recent = 14 THEN avg(sum(direction)) OVER recent END AS rolling_mean
FROM dated_events
WHERE status != 'Pending'
GROUP BY obs_date, status
WINDOW recent AS (PARTITION BY status ORDER BY obs_date ROWS 13 PRECEDING)
