-- uses: distances_to_sales, area_mean_rates
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY row_no ORDER BY distance) - 1 AS nearer,
           count(*) OVER (PARTITION BY row_no, distance) AS tied,
           (SELECT greatest(count(*) * 3 // 100, 1) FROM valuation_rows WHERE row_role = 'sold') AS k
    FROM distances_to_sales
), near AS (
    SELECT row_no,
           coalesce(avg(sold_per_sqft) FILTER (distance = 0),
                    weighted_avg(sold_per_sqft, least((k - nearer) / tied, 1) / nullif(distance, 0))) AS mean_rate
    FROM ranked
    WHERE nearer < k
    GROUP BY row_no
)
SELECT row_no, row_role,
       CASE WHEN n.mean_rate IS NOT NULL THEN 'neighbours' WHEN p.mean_rate IS NOT NULL THEN 'postal'
            WHEN a.mean_rate IS NOT NULL THEN 'area' ELSE 'none' END AS rate_source,
       coalesce(n.mean_rate, p.mean_rate, a.mean_rate) AS rate
FROM valuation_rows
LEFT JOIN near n USING (row_no)
LEFT JOIN area_mean_rates p ON p.area_level = 'postal' AND p.area_name IS NOT DISTINCT FROM postal_first
LEFT JOIN area_mean_rates a ON a.area_level = 'area' AND a.area_name IS NOT DISTINCT FROM area
