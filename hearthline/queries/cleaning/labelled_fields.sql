-- uses: scraped_fields
-- Every label that occurs in a field. Of the text labels, and of the number labels, only the leftmost counts.
WITH labels (kind, label, name) AS (
    VALUES ('text', 'Status:', 'status'), ('text', 'MLS® #', 'mls_no'), ('text', 'PID', 'pid'),
           ('text', 'Type', 'prop_type'), ('text', 'Style', 'style'), ('text', 'Building Style', 'building_style'),
           ('text', 'Lot Size', 'lot_size'), ('text', 'Listed By', 'agent'),
           ('text', 'Compliments of:', 'compliments_of'), ('text', 'Sewer:', 'sewer'), ('text', 'Water:', 'water'),
           ('text', 'Heating:', 'heating'), ('text', 'Fuel Type:', 'fuel_type'),
           ('text', 'Land Features:', 'land_features'), ('text', 'Features:', 'features'),
           ('text', 'Foundation:', 'foundation'), ('text', 'Basement:', 'basement'),
           ('text', 'Driveway/Pkg:', 'driveway'), ('text', 'Utilities:', 'utilities'), ('text', 'Roof:', 'roof'),
           ('text', 'Flooring:', 'flooring'), ('text', 'Garage:', 'garage'), ('text', 'Garage Type:', 'garage_type'),
           ('text', 'Waterfront:', 'waterfront'), ('text', 'Rental Equipment:', 'rental_equipment'),
           ('text', 'Exterior:', 'exterior'), ('text', 'Elementary School:', 'school_elem'),
           ('text', 'Jr High School:', 'school_jrhigh'), ('text', 'High School:', 'school_high'),
           ('number', 'Sq. Footage', 'sqft_mla'), ('number', 'Total Fin Sq. Footage', 'sqft_tla'),
           ('number', 'Prov. Parcel Size', 'parcel_size'), ('number', 'Bedrooms:', 'bedrooms'),
           ('number', 'Bathrooms:', 'bathrooms'), ('number', 'Building Age:', 'building_age'),
           ('other', 'Price', 'price'), ('other', 'Assessment', 'assessment'), ('other', 'Condo Fee', 'condo_fee'),
           ('other', 'List Date', 'list_date')
)
SELECT line_id, field_no, field, kind, label, name, strpos(field, label) AS start
FROM scraped_fields JOIN labels ON contains(field, label)
QUALIFY kind = 'other' OR start = min(start) OVER (PARTITION BY line_id, field_no, kind)
