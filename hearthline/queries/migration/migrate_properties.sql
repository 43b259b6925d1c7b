-- uses: numbered_legacy_rows
-- Fed in ascending order, mode() gives ties to the smallest value.
SELECT prop_id, max(datetime) AS last_update,
       list_mode(list_sort(list(COLUMNS(* EXCLUDE (
           prop_id, row_no, datetime, status, price, days_on_market,
           lat, lon, osm_id, place_id, osm_type, osm_importance, osm_displayname))))) AS "\0"
FROM numbered_legacy_rows
WHERE address IS NOT NULL
GROUP BY prop_id
