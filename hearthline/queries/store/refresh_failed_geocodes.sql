-- uses: first_geocodes, usable_hits
WITH searches AS (
    SELECT DISTINCT address, g.row_no IS NOT NULL AS was_stored,
           regexp_replace(address, '^(Unit [0-9]+ )?([0-9]+-)?(Lot )?', '') AS without_prefix,
           translate(regexp_replace(without_prefix, ', Nova Scotia - For Sale \$[0-9]+,[0-9]+', '', 'g'), '/><', '') AS bare,
           CASE WHEN contains(bare, 'NS, Canada') THEN bare ELSE bare || ', NS, Canada' END AS address_norm
    FROM listing_properties LEFT JOIN first_geocodes g USING (address)
    WHERE address IS NOT NULL AND (lat IS NULL OR lon IS NULL)
)
SELECT address,
       CASE WHEN NOT was_stored THEN 'inserted' WHEN osm_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS merge_action,
       osm_id IS NOT NULL AS matched, h.* EXCLUDE (address_norm)
FROM searches LEFT JOIN usable_hits h USING (address_norm)
