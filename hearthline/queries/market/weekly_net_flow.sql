-- uses: weekly_status_flow
SELECT week_start, sum(greatest(signed_n, 0))::BIGINT AS n_enter, sum(greatest(-signed_n, 0))::BIGINT AS n_exit,
       CASE WHEN week_start != DATE '2020-09-07' THEN sum(signed_n)::BIGINT END AS net_change
FROM weekly_status_flow
GROUP BY week_start
