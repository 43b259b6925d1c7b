WITH files AS (
    SELECT source_file, count(*) AS n_lines,
           regexp_full_match(source_file, 'listings_[0-9]{9,}\.(csv|done)') AS is_run
    FROM scrape_lines
    GROUP BY source_file
)
SELECT source_file,
       CASE WHEN NOT is_run THEN 'ignored'
            WHEN source_file LIKE '%.done' THEN 'done'
            WHEN replace(source_file, '.csv', '.done') IN (SELECT source_file FROM files) THEN 'superseded'
            ELSE 'pending' END AS file_state,
       CASE WHEN is_run AND source_file[10:13] != '0000'
            THEN try_strptime(source_file[10:13] || '-' || source_file[14:15] || '-' || source_file[16:17], '%Y-%m-%d')::DATE
       END AS file_date,
       CASE WHEN is_run THEN try_cast(split_part(source_file[18:], '.', 1) AS INTEGER) END AS run_no,
       n_lines
FROM files
