SELECT DISTINCT ON (prop_id) * FROM listing_properties WHERE prop_id IS NOT NULL ORDER BY prop_id, row_no
