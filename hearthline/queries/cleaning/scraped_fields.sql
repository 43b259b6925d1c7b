-- uses: repair_scrape_lines
SELECT line_id, source_file, datetime, unnest(field_texts) AS field, generate_subscripts(field_texts, 1) AS field_no
FROM repair_scrape_lines
