-- uses: parsed_listings
WITH classed AS (
    SELECT source_file,
           CASE WHEN update_id IS NULL THEN 'no_key'
                WHEN update_id IN (SELECT update_id FROM listing_updates) THEN 'stored'
                WHEN row_number() OVER (PARTITION BY update_id ORDER BY source_file, line_id) > 1 THEN 'repeated'
                ELSE 'added' END AS class
    FROM parsed_listings
    WHERE file_state != 'ignored'
)
SELECT source_file, file_state, count(class) AS n_ok,
       count(*) FILTER (class = 'no_key') AS n_no_key, count(*) FILTER (class = 'stored') AS n_stored,
       count(*) FILTER (class = 'repeated') AS n_repeated, count(*) FILTER (class = 'added') AS n_added
FROM scrape_file_ledger LEFT JOIN classed USING (source_file)
WHERE file_state != 'ignored'
GROUP BY source_file, file_state
