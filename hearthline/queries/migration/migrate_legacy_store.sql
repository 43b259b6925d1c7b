-- uses: migrate_postals, migrate_properties, migrate_updates, migrate_geocodes
SELECT *
FROM (VALUES ('postals', (SELECT count(*) FROM postal_codes), (SELECT count(*) FROM migrate_postals)),
             ('listing_properties', (SELECT count(*) FROM legacy_listings), (SELECT count(*) FROM migrate_properties)),
             ('listing_updates', (SELECT count(*) FROM legacy_listings), (SELECT count(*) FROM migrate_updates)),
             ('geocodes', (SELECT count(*) FROM legacy_listings), (SELECT count(*) FROM migrate_geocodes))
     ) counts (table_name, source_rows, rows_written)
