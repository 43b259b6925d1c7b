-- uses: located_sales
-- By brute force, which is the point of a cross-check, and is meant for small snapshots only.
SELECT v.row_no, v.row_role, s.row_no AS sold_row_no, s.per_sqft AS sold_per_sqft,
       sqrt(pow((v.lon - s.lon) / lon_unit, 2) + pow((v.lat - s.lat) / lat_unit, 2)) AS distance
FROM valuation_rows v JOIN located_sales s ON v.lat IS NOT NULL AND v.lon IS NOT NULL
