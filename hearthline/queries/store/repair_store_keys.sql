WITH keys AS (
    SELECT 'listing_properties' AS table_name, count(*) AS total, count(prop_id) AS keyed, count(DISTINCT prop_id) AS kept
    FROM listing_properties
    UNION ALL
    SELECT 'listing_updates', count(*), count(update_id), count(DISTINCT update_id) FROM listing_updates
    UNION ALL
    SELECT 'geocodes', count(*), count(address), count(DISTINCT address) FROM geocodes
)
SELECT table_name, total AS rows_before, total - keyed AS null_keys, keyed - kept AS repeats, kept AS rows_after,
       kept < total AS rewritten
FROM keys
