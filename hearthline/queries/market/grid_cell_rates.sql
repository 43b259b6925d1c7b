-- uses: located_rates
WITH binned AS (
    SELECT prop_id, rate,
           ((round(lon * 1e6)::BIGINT + 63801000) // 2000)::INTEGER AS ix,
           ((round(lat * 1e6)::BIGINT - 44449000) // 2000)::INTEGER AS iy
    FROM located_rates
)
SELECT ix, iy, (-63.8 + 0.002 * ix)::DOUBLE AS lon, (44.45 + 0.002 * iy)::DOUBLE AS lat,
       count(*) AS n_points, count(DISTINCT prop_id) AS n_listings, avg(rate) AS mean_rate
FROM binned
GROUP BY ix, iy
