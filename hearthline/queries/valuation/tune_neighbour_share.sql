-- uses: distances_to_sales
WITH shares AS (
    SELECT share_pct,
           least(greatest((SELECT count(*) FROM valuation_rows WHERE row_role = 'sold') * share_pct // 100, 1),
                 (SELECT count(*) - 1 FROM located_sales)) AS k
    FROM unnest([1, 2, 3, 5, 10]) tried (share_pct)
), ranked AS (
    SELECT row_no, per_sqft, sold_per_sqft, distance,
           rank() OVER (PARTITION BY row_no ORDER BY distance) - 1 AS nearer,
           count(*) OVER (PARTITION BY row_no, distance) AS tied
    FROM distances_to_sales JOIN located_sales USING (row_no)
    WHERE row_no != sold_row_no
), errors AS (
    SELECT share_pct, k,
           coalesce(avg(sold_per_sqft) FILTER (distance = 0),
                    weighted_avg(sold_per_sqft, least((k - nearer) / tied, 1) / nullif(distance, 0))) - per_sqft AS miss
    FROM ranked JOIN shares ON nearer < k
    GROUP BY share_pct, k, row_no, per_sqft
)
SELECT share_pct, k, count(*) AS n, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       row_number() OVER (ORDER BY round(rmse, 9), share_pct) = 1 AS is_best
FROM errors
GROUP BY share_pct, k
