-- uses: valuation_rows
SELECT row_no, lat, lon, per_sqft,
       CASE WHEN count(DISTINCT lat) OVER () > 1 THEN stddev_samp(lat) OVER () ELSE 1 END AS lat_unit,
       CASE WHEN count(DISTINCT lon) OVER () > 1 THEN stddev_samp(lon) OVER () ELSE 1 END AS lon_unit
FROM valuation_rows
WHERE row_role = 'sold' AND lat IS NOT NULL AND lon IS NOT NULL AND per_sqft IS NOT NULL
