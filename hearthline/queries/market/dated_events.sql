-- uses: market_transitions
SELECT *, timezone('UTC', datetime)::DATE AS obs_date, date_trunc('week', obs_date)::DATE AS week_start,
       CASE WHEN status = 'For Sale' THEN 1
            WHEN status IN ('Sold', 'Defunct', 'Withdrawn', 'Cancelled', 'Expired') THEN -1 END AS direction,
       row_no = min(row_no) OVER (PARTITION BY datetime, mls_no) AS first_at_instant
FROM market_transitions
