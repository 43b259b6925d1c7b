SELECT address_norm, coords.lat AS lat, coords.lon AS lon, osm_id, place_id, osm_type, osm_importance, osm_displayname
FROM gazetteer
QUALIFY hit_id = min(hit_id) OVER (PARTITION BY address_norm)
    AND osm_id IS NOT NULL AND contains(osm_displayname, 'Canada')
