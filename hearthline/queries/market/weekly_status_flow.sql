-- uses: dated_events
SELECT week_start, status, week_start + 6 AS week_end, count(*) AS n, sum(direction)::BIGINT AS signed_n
FROM dated_events
WHERE first_at_instant AND direction IS NOT NULL
GROUP BY week_start, status
