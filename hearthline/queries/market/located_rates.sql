-- uses: market_observations
SELECT prop_id, lon, lat, price / nullif(sqft_tla, 0) AS rate
FROM market_observations
WHERE osm_id IS NOT NULL AND lon BETWEEN -63.8 AND -63.4 AND lat BETWEEN 44.45 AND 44.85 AND rate < 1000
