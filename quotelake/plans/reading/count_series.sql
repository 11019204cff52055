WITH stored AS (
    SELECT 'bar' AS kind, symbol, exchange, bar_interval, datetime, deleted,
        date_trunc('month', datetime)::DATE AS period
    FROM stored_bars
    UNION ALL
    SELECT 'tick', symbol, exchange, '', datetime, deleted, datetime::DATE FROM stored_ticks
), asked AS (
    SELECT kind, symbol, exchange, if(kind = 'bar', bar_interval, '') AS bar_interval,
        count(*) AS request_count
    FROM delete_requests
    WHERE kind IN ('bar', 'tick')
    GROUP BY ALL
)
SELECT kind, symbol, exchange, bar_interval, request_count,
    count(*) FILTER (NOT deleted) AS live_rows,
    count(DISTINCT period) FILTER (NOT deleted) AS periods
FROM asked LEFT JOIN stored USING (kind, symbol, exchange, bar_interval)
WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND bar_interval IS NOT NULL
GROUP BY ALL
