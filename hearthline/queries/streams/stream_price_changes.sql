WITH accepted AS (
    SELECT row_no, prop_id, datetime, status, price
    FROM listing_updates
    WHERE prop_id IS NOT NULL AND datetime IS NOT NULL AND price > 0
    QUALIFY datetime > coalesce(max(datetime) OVER (
        PARTITION BY prop_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-infinity')
)
SELECT *, lag(price) OVER (PARTITION BY prop_id ORDER BY row_no) AS previous_price,
       (price - previous_price) / previous_price AS price_change
FROM accepted
QUALIFY price_change != 0 AND price_change > -0.5 AND price_change < 0.5
