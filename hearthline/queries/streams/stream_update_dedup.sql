SELECT update_id, row_no, prop_id, datetime, status, price, days_on_market, source_file
FROM listing_updates
WHERE update_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY update_id)
