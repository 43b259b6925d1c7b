SELECT prop_id, row_no, datetime, status, price, status = 'For Sale' AS is_open,
       min(datetime) OVER (PARTITION BY prop_id) AS first_seen
FROM listing_updates
WHERE prop_id IS NOT NULL AND datetime IS NOT NULL AND status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prop_id ORDER BY datetime DESC, row_no DESC) = 1
