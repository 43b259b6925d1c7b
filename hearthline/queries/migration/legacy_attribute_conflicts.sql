WITH attributes AS (
    SELECT address, mls_no,
           COLUMNS(* EXCLUDE (address, mls_no, row_no, datetime, status, price, days_on_market,
                              lat, lon, osm_id, place_id, osm_type, osm_importance, osm_displayname))::VARCHAR
    FROM (SELECT * FROM legacy_listings WHERE address IS NOT NULL UNION ALL BY NAME SELECT NULL AS address)
), counted AS (
    SELECT attribute_name, address, mls_no, count(value) AS n,
           max(count(value)) OVER (PARTITION BY attribute_name, address, mls_no) AS top
    FROM attributes UNPIVOT INCLUDE NULLS (value FOR attribute_name IN (COLUMNS(* EXCLUDE (address, mls_no))))
    GROUP BY attribute_name, address, mls_no, value
), listings AS (
    SELECT attribute_name, count(*) FILTER (n > 0) AS n_values, count(*) FILTER (n > 0 AND n = top) AS n_top,
           sum(n) - max(n) AS overruled
    FROM counted
    GROUP BY attribute_name, address, mls_no
)
SELECT attribute_name, count(*) FILTER (n_values > 0) AS n_filled, count(*) FILTER (n_values > 1) AS n_conflicting,
       count(*) FILTER (n_top > 1) AS n_tied, sum(overruled)::BIGINT AS n_overruled
FROM listings
GROUP BY attribute_name
