-- uses: metro_readings
WITH states AS (
    SELECT *
    FROM metro_readings
    WHERE price < 1000000 AND prop_type IN ('Single Family', 'Condominium') AND coalesce(sqft_mla, sqft_tla) IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY pid, status, price)
)
SELECT *, list_avg([sqft_mla, sqft_tla]) AS sqft, price / nullif(sqft, 0) AS per_sqft,
       CASE WHEN status = 'Sold' THEN 'sold'
            WHEN status = 'For Sale' AND NOT bool_or(status = 'Sold') OVER (PARTITION BY pid) THEN 'open' END AS row_role
FROM states
QUALIFY row_role IS NOT NULL
