-- uses: repair_store_keys
WITH checks (table_name, check_name, n_bad) AS (
    SELECT table_name, 'null_key', null_keys FROM repair_store_keys
    UNION ALL
    SELECT table_name, 'repeated_key', repeats FROM repair_store_keys
    UNION ALL
    SELECT 'listing_updates', 'no_property', count(*) FROM listing_updates ANTI JOIN listing_properties USING (prop_id)
    UNION ALL
    SELECT 'listing_properties', 'no_geocode', count(*) FROM listing_properties ANTI JOIN geocodes USING (address)
    UNION ALL
    SELECT 'listing_properties', 'split_identity', count(*)
    FROM (SELECT 1 FROM listing_properties QUALIFY prop_id > min(prop_id) OVER (PARTITION BY address, unit, mls_no))
)
SELECT table_name, check_name, rows_before AS n_rows, n_bad, n_bad = 0 AS passed
FROM checks JOIN repair_store_keys USING (table_name)
