-- uses: ordinary_home_events
SELECT loc_bin, prop_type, count(*) AS n,
       CASE WHEN count(DISTINCT sqft_mla) > 1 THEN covar_pop(price, sqft_mla) / var_pop(sqft_mla) END AS slope,
       avg(price) - coalesce(slope, 0) * avg(sqft_mla) AS intercept,
       printf('%.2e', slope)::DOUBLE AS slope_rounded, printf('%.2e', intercept)::DOUBLE AS intercept_rounded
FROM ordinary_home_events
GROUP BY loc_bin, prop_type
