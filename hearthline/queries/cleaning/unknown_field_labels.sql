-- uses: labelled_fields
SELECT CASE WHEN contains(field, ':') THEN trim(split_part(field, ':', 1), ' ') ELSE '(none)' END AS field_label,
       count(*) AS n_fields, count(DISTINCT line_id) AS n_lines, count(DISTINCT source_file) AS n_files,
       min(datetime) AS first_seen, max(datetime) AS last_seen, min(field) AS example
FROM scraped_fields ANTI JOIN labelled_fields USING (line_id, field_no)
GROUP BY field_label
