-- uses: load_updates, load_properties, load_geocodes, first_properties, first_geocodes
WITH properties AS (
    SELECT prop_id, address, unit, loc_bin FROM first_properties
    UNION ALL
    SELECT prop_id, address, unit, loc_bin FROM load_properties
), places AS (
    SELECT address, lat, lon FROM first_geocodes
    UNION ALL
    SELECT address, lat, lon FROM load_geocodes
)
SELECT update_id, prop_id, datetime, status, price, source_file, address, unit, loc_bin, lat, lon
FROM load_updates LEFT JOIN properties USING (prop_id) LEFT JOIN places USING (address)
