-- uses: parsed_listings
WITH seen AS (
    SELECT address, unit, mls_no, min(source_file) AS first_file, count(*) AS n_lines
    FROM parsed_listings
    WHERE file_state = 'pending'
    GROUP BY address, unit, mls_no
), matched AS (
    SELECT *,
           (SELECT min(prop_id) FROM listing_properties p
            WHERE p.address IS NOT DISTINCT FROM seen.address AND p.unit IS NOT DISTINCT FROM seen.unit
              AND p.mls_no IS NOT DISTINCT FROM seen.mls_no) AS stored_id
    FROM seen
)
SELECT address, unit, mls_no,
       coalesce(stored_id, (SELECT coalesce(max(prop_id), 0) FROM listing_properties) + row_number() OVER (
           PARTITION BY stored_id ORDER BY first_file, address NULLS LAST, mls_no NULLS LAST, unit NULLS LAST)) AS prop_id,
       stored_id IS NULL AS is_new, first_file, n_lines
FROM matched
