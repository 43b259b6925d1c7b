-- uses: scrape_file_ledger, parse_text_fields, parse_number_fields, parse_addresses
SELECT line_id, source_file, file_state, datetime, description,
       (floor(epoch_us(datetime) / 1e6)::BIGINT::VARCHAR || substr(mls_no::VARCHAR, 5, 5))::BIGINT AS update_id,
       t.* EXCLUDE (line_id), n.* EXCLUDE (line_id), a.* EXCLUDE (line_id)
FROM repair_scrape_lines
JOIN scrape_file_ledger USING (source_file)
JOIN parse_text_fields t USING (line_id)
JOIN parse_number_fields n USING (line_id)
JOIN parse_addresses a USING (line_id)
