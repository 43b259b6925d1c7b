WITH judged AS (
    SELECT *, datetime::DATE AS obs_date, max(datetime) OVER () AS newest,
           coalesce(datetime + INTERVAL 7 DAY <= max(datetime) OVER (
               ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
    FROM listing_updates
    WHERE update_id IS NOT NULL AND datetime IS NOT NULL AND status IS NOT NULL
), sorted AS (
    SELECT *, NOT late AND row_no = min(row_no) OVER (PARTITION BY update_id, obs_date, late) AS accepted FROM judged
)
SELECT obs_date, status, count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (NOT accepted AND NOT late) AS n_replayed, count(*) FILTER (late) AS n_late,
       avg(price) FILTER (accepted) AS mean_price
FROM sorted
WHERE newest >= obs_date + INTERVAL 8 DAY
GROUP BY obs_date, status
