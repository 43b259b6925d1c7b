-- uses: changed_and_sold_parcels
WITH chosen AS (
    SELECT * FROM changed_and_sold_parcels
    ORDER BY sold_list_date DESC NULLS LAST, last_event DESC, pid DESC NULLS LAST
    LIMIT 20
), panels AS (
    SELECT *, (row_number() OVER (ORDER BY last_event, pid NULLS FIRST))::INTEGER AS panel_no FROM chosen
)
SELECT row_no, panel_no, p.pid, first_address, timezone('UTC', datetime)::DATE AS obs_date, status, price
FROM panels p JOIN market_transitions t ON p.pid IS NOT DISTINCT FROM t.pid
WHERE price < 1000000
QUALIFY row_number() OVER (PARTITION BY p.pid, unit_address, status, price ORDER BY datetime, row_no) = 1
