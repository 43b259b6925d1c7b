-- uses: load_properties, load_updates, load_geocodes
SELECT source_file, table_name, count(*) AS rows_added
FROM (SELECT source_file, 'listing_properties' AS table_name FROM load_properties
      UNION ALL
      SELECT source_file, 'listing_updates' FROM load_updates
      UNION ALL
      SELECT min(source_file), 'geocodes' FROM load_geocodes JOIN clean_scrape_files USING (address) GROUP BY address)
GROUP BY source_file, table_name
