-- uses: load_properties, load_updates, load_scrape_files
WITH filled AS (
    UNPIVOT (SELECT 'listing_properties' AS table_name, count(COLUMNS([
                 'prop_id', 'last_update', 'address', 'street', 'city', 'postal', 'url', 'description',
                 'mls_no', 'pid', 'list_date', 'postal_city', 'loc_bin'])) FROM load_properties)
    ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE n_filled
), all_filled AS (
    FROM filled
    UNION ALL
    FROM (UNPIVOT (SELECT 'listing_updates' AS table_name, count(COLUMNS(*)) FROM load_updates)
          ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE n_filled)
), attempts AS (
    SELECT *, min_filled_pct = 50 AND bool_and(n_filled = rows_added) OVER () AS loaded_before
    FROM all_filled JOIN load_scrape_files USING (table_name), (VALUES (100), (50)) percents (min_filled_pct)
), checks AS (
    SELECT *, 100 * n_filled >= min_filled_pct * rows_added AS passed FROM attempts
)
SELECT min_filled_pct, table_name, column_name, IF(loaded_before, 0, rows_added) AS n_rows,
       IF(loaded_before, 0, n_filled) AS n_filled, passed,
       bool_and(passed) OVER (PARTITION BY min_filled_pct) AS committed,
       IF(committed, rows_after, rows_before) AS rows_after
FROM checks
