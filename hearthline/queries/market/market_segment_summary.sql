-- uses: market_transitions
SELECT loc_bin, prop_type,
       list_position(['Halifax Peninsula', 'Halifax, Off Peninsula', 'Dartmouth', 'HRM, Other'], loc_bin) AS bin_rank,
       list_position(['Single Family', 'Condominium', 'Mobile', 'Land', 'Multiplex', 'Cottage', 'Commercial',
                      'Industrial', 'Other'], prop_type) AS type_rank,
       (row_number() OVER (ORDER BY bin_rank NULLS LAST, loc_bin, type_rank NULLS LAST, prop_type))::INTEGER AS sort_no,
       count(DISTINCT prop_id) AS n_listings, count(*) FILTER (status = 'Sold') AS n_sales,
       median(price) FILTER (status = 'Sold') AS median_sale_price
FROM market_transitions
GROUP BY loc_bin, prop_type
