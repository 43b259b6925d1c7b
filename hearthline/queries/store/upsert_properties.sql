-- uses: clean_scrape_files, first_properties
WITH incoming AS (
    SELECT prop_id, max(datetime) AS last_update,
           list_mode(list_sort(list(
               COLUMNS(* EXCLUDE (prop_id, datetime, line_id, update_id, status, price, days_on_market))))) AS "\0"
    FROM clean_scrape_files
    GROUP BY prop_id
), actions AS (
    SELECT prop_id,
           CASE WHEN s.row_no IS NULL THEN 'inserted'
                WHEN i.last_update > coalesce(s.last_update, '-infinity') THEN 'updated'
                ELSE 'kept' END AS merge_action
    FROM first_properties s FULL JOIN incoming i USING (prop_id)
), layers AS (
    SELECT * EXCLUDE (row_no), 0 AS layer FROM first_properties
    UNION ALL BY NAME
    SELECT incoming.*, 1 AS layer FROM incoming JOIN actions USING (prop_id) WHERE merge_action != 'kept'
)
SELECT prop_id, merge_action, arg_max(COLUMNS(* EXCLUDE (prop_id, merge_action, layer)), layer) AS "\0"
FROM layers JOIN actions USING (prop_id)
GROUP BY prop_id, merge_action
