-- uses: scrape_file_ledger, load_updates
SELECT source_file, file_state, file_state = 'pending' AS archived, n_lines, coalesce(n, 0) AS n_updates_added,
       IF(archived, (row_number() OVER (PARTITION BY file_state ORDER BY source_file) + 9) // 10, NULL) AS batch_no
FROM scrape_file_ledger
LEFT JOIN (SELECT source_file, count(*) AS n FROM load_updates GROUP BY source_file) USING (source_file)
