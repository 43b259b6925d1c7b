-- uses: repair_scrape_lines
WITH titles AS (
    SELECT line_id, url,
           nullif(regexp_extract(title, '[A-Za-z][0-9][A-Za-z][ -]?[0-9][A-Za-z][0-9]'), '') AS code,
           coalesce(regexp_replace(title, ', ' || code, ''), title) AS rest,
           regexp_replace(rest, 'Unit [0-9]+ ', '', 'g') AS address
    FROM repair_scrape_lines
    WHERE verdict = 'ok'
)
SELECT line_id, address,
       nullif(regexp_extract(rest, 'Unit ([0-9]+)', 1), '') AS unit,
       split_part(address, ', ', 1) AS street,
       CASE WHEN contains(address, ', ') THEN substr(address, strpos(address, ', ') + 2) END AS city,
       upper(left(code, 3) || ' ' || right(code, 3)) AS postal,
       upper(left(code, 3)) AS postal_first,
       upper(right(code, 3)) AS postal_last,
       replace(url, '&print=1', '') AS url
FROM titles
