-- uses: homes_to_value
SELECT row_no, row_role, area, per_sqft, median(per_sqft) OVER peers AS median_rate,
       1.4826 * mad(per_sqft) OVER peers AS mad_rate, (per_sqft - median_rate) / nullif(mad_rate, 0) AS rate_z
FROM homes_to_value
WHERE per_sqft IS NOT NULL
WINDOW peers AS (PARTITION BY row_role, area)
