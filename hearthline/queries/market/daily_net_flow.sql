-- uses: dated_events
SELECT obs_date, count(*) FILTER (direction = 1) AS n_enter, count(*) FILTER (direction = -1) AS n_exit,
       sum(direction)::BIGINT AS net_change
FROM dated_events
WHERE direction IS NOT NULL
GROUP BY obs_date
