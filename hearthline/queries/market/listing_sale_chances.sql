-- uses: listing_spells, time_on_market_curves
WITH ahead AS (
    SELECT prop_id, s.loc_bin, last_day, n_ended, n_sold / n_at_risk AS selling,
           product(1 - n_ended / n_at_risk)
               OVER (PARTITION BY prop_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lasting
    FROM listing_spells s
    LEFT JOIN time_on_market_curves c ON s.loc_bin = c.loc_bin AND day BETWEEN last_day + 1 AND last_day + 30
    WHERE exit_status IS NULL
)
SELECT prop_id, loc_bin, last_day::INTEGER AS days_listed, coalesce(sum(n_ended), 0)::BIGINT AS n_precedents,
       sum(coalesce(lasting, 1) * selling) AS sale_chance
FROM ahead
GROUP BY prop_id, loc_bin, last_day
