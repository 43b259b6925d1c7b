-- uses: parse_text_fields, parse_number_fields, parse_addresses
SELECT r.source_file, count(*) AS n_lines, count(*) - count(DISTINCT raw_line) AS n_repeated,
       count(*) FILTER (verdict = 'ok') AS n_ok,
       count(*) FILTER (verdict = 'no_letters') AS n_no_letters,
       count(*) FILTER (verdict = 'bad_time') AS n_bad_time,
       count(*) FILTER (verdict = 'no_title') AS n_no_title,
       n_ok - count(mls_no) AS n_no_mls, n_ok - count(status) AS n_no_status,
       n_ok - count(price) AS n_no_price, n_ok - count(postal) AS n_no_postal,
       min(datetime) AS first_time, max(datetime) AS last_time
FROM scrape_lines
JOIN repair_scrape_lines r USING (line_id)
LEFT JOIN parse_text_fields USING (line_id)
LEFT JOIN parse_number_fields USING (line_id)
LEFT JOIN parse_addresses USING (line_id)
GROUP BY r.source_file
