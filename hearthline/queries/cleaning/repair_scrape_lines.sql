WITH repaired AS (
    SELECT line_id, source_file,
           replace(raw_line, '"', '') AS unquoted,
           regexp_replace(unquoted, '(\d\d\.\d{6}),', '\1' || chr(9), 'g') AS after_time,
           replace(after_time, ',https', chr(9) || 'https') AS before_link,
           regexp_replace(before_link, ',([A-Z,])', chr(9) || '\1', 'g') AS line,
           [trim(cell, ' ') FOR cell IN string_split(line, chr(9))] AS cells
    FROM scrape_lines
), classed AS (
    SELECT *,
           CASE WHEN NOT regexp_matches(line, '[A-Za-z]') THEN 'no_letters'
                WHEN NOT regexp_full_match(cells[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
                     OR cells[1] LIKE '0000%'
                     OR try_strptime(cells[1][:19], '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
                WHEN coalesce(cells[2], '') = '' THEN 'no_title'
                ELSE 'ok' END AS verdict
    FROM repaired
)
SELECT line_id, source_file, verdict,
       CASE WHEN verdict = 'ok' THEN try_cast(cells[1] || '+00' AS TIMESTAMPTZ) END AS datetime,
       CASE WHEN verdict = 'ok' THEN cells[2] END AS title,
       CASE WHEN verdict = 'ok' THEN nullif(cells[3], '') END AS url,
       CASE WHEN verdict = 'ok' THEN nullif(cells[4], '') END AS description,
       CASE WHEN verdict = 'ok' THEN [cell FOR cell IN cells[5:] IF cell != ''] END AS field_texts
FROM classed
