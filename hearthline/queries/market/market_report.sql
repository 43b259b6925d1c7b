-- uses: market_transitions
SELECT (SELECT count(*) FROM listing_updates) AS n_updates, (SELECT count(*) FROM listing_properties) AS n_properties,
       count(*) AS new_today, 'in the afternoon on Monday September 7, 2020' AS updated_text
FROM market_transitions
WHERE datetime > TIMESTAMPTZ '2020-09-06 00:00:00+00'
