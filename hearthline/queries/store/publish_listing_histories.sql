-- uses: first_properties
WITH readings AS (
    SELECT *, row_number() OVER (PARTITION BY prop_id ORDER BY datetime, row_no) AS place
    FROM (SELECT DISTINCT ON (update_id) * FROM listing_updates WHERE update_id IS NOT NULL ORDER BY update_id, row_no)
    WHERE datetime IS NOT NULL
), seen AS (
    SELECT prop_id, count(*) AS n_readings, min(datetime) AS first_seen, max(datetime) AS last_seen
    FROM readings GROUP BY prop_id
), sales AS (
    SELECT DISTINCT ON (prop_id) prop_id, place AS sale_place, datetime AS sold_at, price AS sale_price
    FROM readings WHERE status = 'Sold' AND price > 0 ORDER BY prop_id, place
), asks AS (
    SELECT prop_id, arg_min(price, place) AS first_ask, arg_max(price, place) AS last_ask,
           count(*) FILTER (price < price_before) AS n_cuts
    FROM (SELECT *, lag(price) OVER (PARTITION BY prop_id ORDER BY place) AS price_before
          FROM readings LEFT JOIN sales USING (prop_id)
          WHERE status = 'For Sale' AND price > 0 AND (sale_place IS NULL OR place < sale_place))
    GROUP BY prop_id
)
SELECT prop_id, loc_bin, prop_type, coalesce(n_readings, 0) AS n_readings, first_seen, last_seen, first_ask, last_ask,
       coalesce(n_cuts, 0) AS n_cuts, sold_at, sale_price, sale_price / last_ask AS sale_to_ask
FROM first_properties LEFT JOIN seen USING (prop_id) LEFT JOIN sales USING (prop_id) LEFT JOIN asks USING (prop_id)
