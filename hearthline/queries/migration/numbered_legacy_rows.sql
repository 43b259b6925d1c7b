SELECT dense_rank() OVER (ORDER BY address NULLS LAST, mls_no NULLS LAST) AS prop_id, *, NULL::VARCHAR AS source_file
FROM legacy_listings
