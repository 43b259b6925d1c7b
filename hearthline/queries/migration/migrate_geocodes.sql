SELECT address, lat, lon, osm_id, place_id, osm_type, osm_importance, osm_displayname
FROM legacy_listings
QUALIFY row_no = min(row_no) OVER (PARTITION BY address)
