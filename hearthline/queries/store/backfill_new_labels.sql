-- uses: labelled_fields, parsed_listings
WITH found AS (
    SELECT line_id, field_no, field, label, name, strpos(field, label) AS start
    FROM scraped_fields
    JOIN (VALUES ('Listing Size:', 'listing_size'), ('Zoning:', 'zoning')) labels (label, name) ON contains(field, label)
    UNION ALL
    SELECT line_id, field_no, field, label, name, start FROM labelled_fields WHERE kind = 'text'
), winners AS (
    SELECT line_id, name, arg_max(trim(left(field, start - 1) || substr(field, start + length(label)), ' '), field_no) AS raw
    FROM (FROM found QUALIFY start = min(start) OVER (PARTITION BY line_id, field_no))
    GROUP BY line_id, name
), read AS (
    SELECT address, unit, mls_no, name, CASE raw WHEN 'Yes' THEN 'TRUE' WHEN 'No' THEN 'FALSE' ELSE raw END AS value
    FROM winners JOIN parsed_listings USING (line_id)
    WHERE file_state != 'ignored' AND raw NOT IN ('', 'N/A', 'None')
), best AS (
    SELECT *
    FROM (SELECT *, count(*) AS n FROM read GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY address, unit, mls_no, name ORDER BY n DESC, value) = 1
)
SELECT row_no, prop_id,
       any_value(value) FILTER (name = 'listing_size') AS listing_size, any_value(value) FILTER (name = 'zoning') AS zoning
FROM listing_properties p
LEFT JOIN best ON p.address IS NOT DISTINCT FROM best.address AND p.unit IS NOT DISTINCT FROM best.unit
              AND p.mls_no IS NOT DISTINCT FROM best.mls_no
GROUP BY row_no, prop_id
