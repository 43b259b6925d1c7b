-- uses: listing_spells
WITH counted AS (
    SELECT loc_bin, day::INTEGER AS day, count(*) AS n_at_risk,
           count(exit_status) FILTER (last_day = day) AS n_ended,
           count(*) FILTER (last_day = day AND exit_status = 'Sold') AS n_sold, n_ended - n_sold AS n_delisted
    FROM (SELECT DISTINCT loc_bin, last_day AS day FROM listing_spells WHERE exit_status IS NOT NULL)
    JOIN listing_spells USING (loc_bin)
    WHERE day BETWEEN first_day AND last_day
    GROUP BY loc_bin, day
), shares AS (
    SELECT *, product(1 - n_ended / n_at_risk) OVER so_far AS share_open,
           product(1 - n_ended / n_at_risk) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM counted
    WINDOW so_far AS (PARTITION BY loc_bin ORDER BY day)
)
SELECT * EXCLUDE (before),
       nullif(share_open, 0)
           * sqrt(sum(n_ended / n_at_risk / nullif(n_at_risk - n_ended, 0)) OVER so_far) AS open_error,
       sum(coalesce(before, 1) * n_sold / n_at_risk) OVER so_far AS share_sold,
       sum(coalesce(before, 1) * n_delisted / n_at_risk) OVER so_far AS share_delisted
FROM shares
WINDOW so_far AS (PARTITION BY loc_bin ORDER BY day)
