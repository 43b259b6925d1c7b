-- uses: first_properties
SELECT u.row_no, update_id, datetime, status, price, p.* EXCLUDE (row_no),
       CASE WHEN loc_bin != 'Halifax Peninsula' THEN loc_bin
            WHEN postal_first = 'B3H' THEN 'South End' WHEN postal_first = 'B3J' THEN 'Downtown'
            WHEN postal_first = 'B3K' THEN 'North End' WHEN postal_first = 'B3L' THEN 'West End' END AS area
FROM listing_updates u JOIN first_properties p ON u.prop_id = p.prop_id
WHERE datetime IS NOT NULL AND loc_bin != 'Rest of Province'
