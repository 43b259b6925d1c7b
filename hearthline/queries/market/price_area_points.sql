-- uses: ordinary_home_events
SELECT row_no, loc_bin, prop_type, sqft_mla, price, (list_date - DATE '2020-04-01')::INTEGER AS days_since,
       CASE WHEN count(DISTINCT sqft_mla) OVER segment > 1
            THEN regr_intercept(price, sqft_mla) OVER segment + sqft_mla * regr_slope(price, sqft_mla) OVER segment
       END AS line_price
FROM ordinary_home_events
WHERE list_date >= DATE '2020-04-01'
WINDOW segment AS (PARTITION BY loc_bin, prop_type)
