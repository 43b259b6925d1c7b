-- uses: parse_addresses, migrate_postals
WITH placed AS (
    SELECT line_id, postal, postal_first,
           (SELECT min(place_name) FROM migrate_postals WHERE postal_code = postal) AS postal_city,
           CASE postal_first WHEN 'B3H' THEN 'South End' WHEN 'B3J' THEN 'Downtown'
                             WHEN 'B3K' THEN 'North End' WHEN 'B3L' THEN 'West End' END AS peninsula
    FROM parse_addresses
), ranked AS (
    SELECT *,
           CASE WHEN peninsula IS NOT NULL THEN 1
                WHEN contains(postal_city, 'Halifax') THEN 2
                WHEN contains(postal_city, 'Dartmouth') THEN 3
                WHEN postal_first BETWEEN 'B2V' AND 'B4G' THEN 4
                ELSE 5 END AS bin_rank
    FROM placed
)
SELECT line_id, postal, postal_city, peninsula,
       ['Halifax Peninsula', 'Halifax, Off Peninsula', 'Dartmouth', 'HRM, Other', 'Rest of Province'][bin_rank] AS loc_bin,
       bin_rank
FROM ranked
