SELECT row_no, pid, price, description
FROM legacy_listings
WHERE price < 1000000 AND sqft_mla > 400 AND prop_type IN ('Single Family', 'Condominium')
  AND loc_bin != 'Rest of Province'
