-- uses: market_transitions
SELECT pid, first(unit_address ORDER BY datetime, row_no) AS first_address,
       min(list_date) FILTER (status = 'Sold') AS sold_list_date, max(datetime) AS last_event, count(*) AS n_events
FROM market_transitions
GROUP BY pid
HAVING count(*) FILTER (status = 'Sold') > 0 AND count(DISTINCT status) FILTER (status != 'Pending') > 1
