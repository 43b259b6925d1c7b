-- uses: load_properties, load_updates, load_geocodes
SELECT *, rows_before + rows_added AS rows_after
FROM (VALUES ('listing_properties', (SELECT count(*) FROM listing_properties), (SELECT count(*) FROM load_properties)),
             ('listing_updates', (SELECT count(*) FROM listing_updates), (SELECT count(*) FROM load_updates)),
             ('geocodes', (SELECT count(*) FROM geocodes), (SELECT count(*) FROM load_geocodes))
     ) counts (table_name, rows_before, rows_added)
