-- uses: formula_model_features
WITH parcels AS (
    SELECT *, first_value(status) OVER newest AS last_status, first_value(datetime) OVER newest AS last_event
    FROM formula_model_features
    WINDOW newest AS (PARTITION BY pid ORDER BY datetime DESC, row_no DESC)
)
SELECT row_no, pid, mls_no, datetime, price, area, last_event
FROM parcels
WHERE status = 'For Sale' AND last_status = 'For Sale'
QUALIFY row_no = min(row_no) OVER (PARTITION BY mls_no, pid)
