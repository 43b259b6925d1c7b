-- uses: metro_readings
WITH states AS (
    SELECT *
    FROM metro_readings
    WHERE price IS NOT NULL AND sqft_mla IS NOT NULL AND sqft_tla IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY pid, status, price)
)
SELECT row_no, pid, mls_no, datetime, status, price, area, sqft_tla,
       CASE WHEN sqft_mla * sqft_tla = 0 THEN sqft_mla + sqft_tla
            ELSE greatest(sqft_mla / 2 + sqft_tla / 2 - 750, 0) END AS sqft_dummy,
       CASE style WHEN 'Condo Apartment' THEN 'Apartment' WHEN 'Townhouse' THEN 'Shared Wall'
                  WHEN 'Condo Townhouse' THEN 'Shared Wall' WHEN 'Semi-Detached' THEN 'Shared Wall'
                  ELSE 'Detached' END AS style_bin,
       style_bin = 'Apartment' AS is_condo,
       CASE WHEN prop_type = 'Condominium' AND regexp_full_match(unit, '\d{1,18}') THEN unit::BIGINT // 100
            ELSE 0 END AS storey,
       bathrooms,
       CASE WHEN is_condo THEN 0 ELSE parcel_size END AS parcel_size,
       coalesce(condo_fee, 0) AS condo_fee,
       CASE WHEN assessment IS NULL OR assessment > 2000000 THEN 0 ELSE assessment / 1000 END AS assessment_k,
       coalesce(nullif(regexp_extract(compliments_of, '^[^ ]* [^ ]*'), ''), 'Unknown') AS agent_key,
       coalesce(building_age, avg(building_age) OVER ()) AS building_age
FROM states
WHERE price < 750000 AND prop_type IN ('Single Family', 'Condominium')
