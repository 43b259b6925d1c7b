-- uses: numbered_legacy_rows
SELECT (floor(epoch_us(datetime) / 1e6)::BIGINT::VARCHAR || substr(abs(mls_no)::VARCHAR, 5, 5))::BIGINT AS update_id,
       prop_id, datetime, status, price, days_on_market, source_file
FROM numbered_legacy_rows
WHERE datetime IS NOT NULL AND mls_no IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY update_id)
