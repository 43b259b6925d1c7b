-- uses: market_transitions
SELECT row_no, pid, datetime, status, price,
       lag(price) OVER (PARTITION BY pid ORDER BY datetime, row_no) AS previous_price,
       (price - previous_price) / nullif(previous_price, 0) AS price_change
FROM market_transitions
QUALIFY price_change > -0.5 AND price_change < 0.5
