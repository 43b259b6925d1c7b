-- uses: days_to_sale
WITH sales AS (
    SELECT week_start, days_to_sale AS days, log10(days) AS x,
           quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY week_start) AS q,
           x >= q[1] - 1.5 * (q[3] - q[1]) - 1e-9 AND x <= q[3] + 1.5 * (q[3] - q[1]) + 1e-9 AS inside
    FROM days_to_sale
    WHERE days_to_sale IS NOT NULL
)
SELECT week_start, count(*) AS n, min(days) FILTER (inside) AS low_days,
       pow(10, q[1]) AS q1_days, pow(10, q[2]) AS median_days, pow(10, q[3]) AS q3_days,
       max(days) FILTER (inside) AS high_days, count(*) FILTER (NOT inside) AS n_outliers
FROM sales
GROUP BY week_start, q
