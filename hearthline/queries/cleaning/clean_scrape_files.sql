-- uses: assign_property_ids, bin_locations
SELECT line_id, source_file, prop_id, update_id, datetime, status, price, days_on_market, l.address, loc_bin, l.postal,
       street, city, postal_first, postal_last, url, description, l.mls_no, pid, list_date, assessment, assessment_year,
       bedrooms, bathrooms, sqft_mla, sqft_tla, lot_size, agent, prop_type, building_style, parcel_size, building_age,
       heating, land_features, water, sewer, foundation, basement, driveway, fuel_type, utilities, features, roof,
       flooring, garage, garage_type, waterfront, rental_equipment, exterior, compliments_of, style, school_elem,
       school_jrhigh, school_high, condo_fee, l.unit, postal_city, peninsula
FROM parsed_listings l
JOIN bin_locations USING (line_id)
JOIN assign_property_ids i
  ON l.address = i.address AND l.unit IS NOT DISTINCT FROM i.unit AND l.mls_no IS NOT DISTINCT FROM i.mls_no
WHERE file_state = 'pending'
