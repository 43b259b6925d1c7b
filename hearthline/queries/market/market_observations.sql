-- uses: metro_readings, first_geocodes
SELECT r.row_no, update_id, prop_id, datetime, status, price, mls_no, pid, address, unit, loc_bin, postal_first,
       prop_type, list_date, sqft_mla, sqft_tla, assessment, assessment_year, lat, lon, osm_id
FROM metro_readings r LEFT JOIN first_geocodes USING (address)
