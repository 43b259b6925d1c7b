-- uses: labelled_fields
WITH winners AS (
    SELECT line_id, name, arg_max(trim(left(field, start - 1) || substr(field, start + length(label)), ' '), field_no) AS raw
    FROM labelled_fields
    WHERE kind = 'text'
    GROUP BY line_id, name
), lines AS (
    SELECT line_id,
           map_from_entries(list((name, CASE WHEN raw = 'Yes' THEN 'TRUE'
                                             WHEN raw = 'No' THEN 'FALSE'
                                             WHEN raw NOT IN ('', 'N/A', 'None') THEN raw END))) AS v
    FROM winners
    GROUP BY line_id
)
SELECT line_id, v['status'] AS status,
       CASE WHEN regexp_full_match(v['mls_no'], '\d{1,18}') THEN v['mls_no']::BIGINT END AS mls_no,
       CASE WHEN regexp_full_match(v['pid'], '\d{1,18}') THEN v['pid']::BIGINT END AS pid,
       v['prop_type'] AS prop_type, v['style'] AS style, v['building_style'] AS building_style,
       v['lot_size'] AS lot_size, v['agent'] AS agent, v['compliments_of'] AS compliments_of, v['sewer'] AS sewer,
       v['water'] AS water, v['heating'] AS heating, v['fuel_type'] AS fuel_type, v['land_features'] AS land_features,
       v['features'] AS features, v['foundation'] AS foundation, v['basement'] AS basement, v['driveway'] AS driveway,
       v['utilities'] AS utilities, v['roof'] AS roof, v['flooring'] AS flooring, v['garage'] AS garage,
       v['garage_type'] AS garage_type, v['waterfront'] AS waterfront, v['rental_equipment'] AS rental_equipment,
       v['exterior'] AS exterior, v['school_elem'] AS school_elem, v['school_jrhigh'] AS school_jrhigh,
       v['school_high'] AS school_high
FROM repair_scrape_lines LEFT JOIN lines USING (line_id)
WHERE verdict = 'ok'
