-- uses: clean_scrape_files
-- Fed in ascending order, mode() gives ties to the smallest value.
WITH first_file AS (
    SELECT * EXCLUDE (line_id, update_id, status, price, days_on_market, source_file), source_file
    FROM clean_scrape_files ANTI JOIN listing_properties USING (prop_id)
    QUALIFY source_file = min(source_file) OVER (PARTITION BY prop_id)
)
SELECT prop_id, max(datetime) AS last_update,
       list_mode(list_sort(list(COLUMNS(* EXCLUDE (prop_id, datetime))))) AS "\0"
FROM first_file
GROUP BY prop_id
