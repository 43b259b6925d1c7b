-- uses: homes_to_value
SELECT CASE WHEN grouping(area) = 1 THEN 'postal' ELSE 'area' END AS area_level,
       coalesce(postal_first, area) AS area_name, count(*) AS n, avg(per_sqft) AS mean_rate
FROM homes_to_value
WHERE row_role = 'sold' AND per_sqft IS NOT NULL
GROUP BY GROUPING SETS (postal_first, area)
