-- uses: days_to_sale
SELECT *
FROM days_to_sale
WHERE row_no IN (SELECT first(row_no ORDER BY datetime, row_no)
                 FROM dated_events
                 WHERE first_at_instant AND status = 'Sold'
                 GROUP BY prop_id)
