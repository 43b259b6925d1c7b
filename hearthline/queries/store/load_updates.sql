-- uses: assign_property_ids
SELECT update_id, prop_id, datetime, status, price, days_on_market, source_file
FROM parsed_listings l
JOIN assign_property_ids i
  ON l.address = i.address AND l.unit IS NOT DISTINCT FROM i.unit AND l.mls_no IS NOT DISTINCT FROM i.mls_no
ANTI JOIN listing_updates USING (update_id)
WHERE file_state = 'pending' AND update_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY source_file, line_id) = 1
