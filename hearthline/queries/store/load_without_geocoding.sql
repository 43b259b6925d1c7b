-- uses: load_properties, load_updates
WITH waiting AS (
    SELECT *
    FROM (SELECT address, prop_id, false AS is_new FROM listing_properties
          UNION ALL SELECT address, prop_id, true FROM load_properties)
    ANTI JOIN geocodes USING (address)
    WHERE address IS NOT NULL
)
SELECT address, count(*) AS n_properties, count(*) FILTER (is_new) AS n_new_properties,
       (SELECT count(DISTINCT update_id) FROM load_updates JOIN waiting w USING (prop_id)
        WHERE w.address = waiting.address) AS n_new_updates
FROM waiting
GROUP BY address
