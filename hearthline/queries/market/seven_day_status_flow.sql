-- uses: daily_status_flow
SELECT obs_date, status, n, signed_n,
       (SELECT CASE WHEN min(obs_date) <= today.obs_date - 6
                    THEN sum(direction) FILTER (obs_date > today.obs_date - 7) / 7 END
        FROM dated_events
        WHERE status = today.status AND obs_date <= today.obs_date) AS rolling_mean
FROM daily_status_flow today
