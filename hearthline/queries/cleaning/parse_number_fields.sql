-- uses: labelled_fields
WITH winners AS (
    SELECT line_id, name, kind, arg_max(field, field_no) AS last_field,
           CASE WHEN kind = 'number' THEN regexp_extract(last_field, '\d*,?\d*,*\d+\.*\d*')
                ELSE regexp_extract(last_field, '\$\d*,?\d*,*\d+') END AS written
    FROM labelled_fields
    WHERE kind != 'text'
    GROUP BY line_id, name, kind
), lines AS (
    SELECT line_id, map_from_entries(list((name, last_field))) AS f,
           map_from_entries(list((name, try_cast(regexp_replace(written, '[$,]', '', 'g') AS DOUBLE)))) AS v
    FROM winners
    GROUP BY line_id
)
SELECT line_id,
       v['price'] * CASE WHEN v['price'] < 10000 THEN 100 ELSE 1 END AS price,
       v['assessment'] AS assessment,
       try_cast(regexp_extract(f['assessment'], '\((\d{4})\)', 1) AS INTEGER) AS assessment_year,
       v['condo_fee'] AS condo_fee,
       try_cast(regexp_extract(f['list_date'], '20\d\d-\d\d-\d\d') AS DATE) AS list_date,
       (timezone('UTC', datetime)::DATE - list_date)::INTEGER AS days_on_market,
       v['sqft_mla'] AS sqft_mla, v['sqft_tla'] AS sqft_tla, v['parcel_size'] AS parcel_size,
       v['bedrooms'] AS bedrooms, v['bathrooms'] AS bathrooms, v['building_age'] AS building_age
FROM repair_scrape_lines LEFT JOIN lines USING (line_id)
WHERE verdict = 'ok'
