-- uses: scrape_file_ledger, parse_addresses, usable_hits
WITH unknown AS (
    SELECT address
    FROM parse_addresses JOIN scrape_lines USING (line_id) JOIN scrape_file_ledger USING (source_file)
    WHERE file_state = 'pending'
    EXCEPT
    SELECT address FROM geocodes
), searches AS (
    SELECT address,
           regexp_replace(address, '^(Unit [0-9]+ )?([0-9]+-)?(Lot )?', '') AS without_prefix,
           translate(regexp_replace(without_prefix, ', Nova Scotia - For Sale \$[0-9]+,[0-9]+', '', 'g'), '/><', '') AS bare,
           CASE WHEN contains(bare, 'NS, Canada') THEN bare ELSE bare || ', NS, Canada' END AS address_norm
    FROM unknown
)
SELECT address, address_norm, osm_id IS NOT NULL AS matched, h.* EXCLUDE (address_norm)
FROM searches LEFT JOIN usable_hits h USING (address_norm)
