-- uses: metro_readings
SELECT row_no, prop_id, datetime, status, price, mls_no, pid, coalesce(unit || '-', '') || address AS unit_address,
       loc_bin, prop_type, list_date, sqft_mla, assessment, assessment_year
FROM metro_readings
WHERE status IS NOT NULL AND prop_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prop_id, status, price ORDER BY datetime, row_no) = 1
