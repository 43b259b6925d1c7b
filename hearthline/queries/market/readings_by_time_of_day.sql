WITH readings AS (
    SELECT prop_id, timezone('UTC', datetime) AS moment, moment::DATE AS obs_date,
           CASE WHEN hour(moment) >= 22 THEN 'late in the evening'
                WHEN hour(moment) >= 17 THEN 'in the evening'
                WHEN hour(moment) >= 13 THEN 'in the afternoon'
                WHEN hour(moment) >= 7 THEN 'in the morning'
                ELSE 'very early in the morning' END AS time_of_day
    FROM listing_updates
    WHERE datetime IS NOT NULL
)
SELECT obs_date, time_of_day, time_of_day || ' on ' || strftime(obs_date, '%A %B %-d, %Y') AS wording,
       count(*) AS n_readings, count(DISTINCT prop_id) AS n_listings
FROM readings
GROUP BY obs_date, time_of_day
