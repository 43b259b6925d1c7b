-- uses: price_changes
SELECT status, count(*) AS n, avg(price_change) AS mean_change
FROM price_changes
WHERE status IN ('Sold', 'For Sale') AND datetime > TIMESTAMPTZ '2020-08-31 14:00:00+00'
GROUP BY status
