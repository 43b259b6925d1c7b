-- uses: dated_events
SELECT row_no, prop_id, loc_bin, week_start, price,
       CASE WHEN list_date IS NOT NULL THEN greatest(obs_date - list_date, 1)::INTEGER END AS days_to_sale
FROM dated_events
WHERE first_at_instant AND status = 'Sold' AND datetime > TIMESTAMPTZ '2020-04-06 00:00:00+00'
  AND price BETWEEN 100000 AND 1000000
