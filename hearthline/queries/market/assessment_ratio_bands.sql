-- uses: market_transitions
SELECT row_no, loc_bin, price, assessment, price / nullif(assessment, 0) AS ratio,
       CASE WHEN ratio >= 10 THEN '10 or more' WHEN ratio >= 3 THEN '3 to 10' WHEN ratio >= 2 THEN '2 to 3'
            WHEN ratio >= 1.5 THEN '1.5 to 2' WHEN ratio >= 1 THEN '1 to 1.5' WHEN ratio < 1 THEN 'below 1' END AS band
FROM market_transitions
WHERE status = 'Sold' AND price < 2000000 AND assessment < 1000000 AND assessment_year = 2020
