WITH periods AS (
    SELECT unnest(['day', 'week']) AS period_kind, timezone('UTC', datetime) AS moment, status
    FROM listing_updates
    WHERE datetime IS NOT NULL AND status IS NOT NULL
)
SELECT period_kind, date_trunc(period_kind, moment)::DATE AS period_start, status, count(*) AS n
FROM periods
GROUP BY ALL
