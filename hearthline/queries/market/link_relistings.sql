-- uses: first_properties
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.prop_id AS a, b.prop_id AS b FROM first_properties a JOIN first_properties b USING (mls_no)
    UNION
    SELECT a.prop_id, b.prop_id FROM first_properties a JOIN first_properties b USING (address)
    WHERE a.unit IS NOT DISTINCT FROM b.unit
    UNION
    SELECT a.prop_id, b.prop_id FROM first_properties a JOIN first_properties b USING (pid)
    WHERE a.unit IS NOT DISTINCT FROM b.unit AND pid != 99999999
), reachable (prop_id, other) AS (
    SELECT prop_id, prop_id FROM first_properties
    UNION
    SELECT prop_id, b FROM reachable JOIN links ON other = a
)
SELECT prop_id, min(other) AS home_id, count(*) AS n_listings
FROM reachable
GROUP BY prop_id
