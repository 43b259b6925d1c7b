-- uses: homes_to_value, first_geocodes
SELECT h.row_no, row_role, pid, datetime, price, sqft, per_sqft, postal_first, area, lat, lon
FROM homes_to_value h LEFT JOIN first_geocodes USING (address)
