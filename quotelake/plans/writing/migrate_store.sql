WITH stored AS (
    SELECT 'bar' AS kind, symbol, exchange, bar_interval, datetime, deleted,
        date_trunc('month', datetime)::DATE AS period
    FROM stored_bars
    UNION ALL
    SELECT 'tick', symbol, exchange, '', datetime, deleted, datetime::DATE FROM stored_ticks
)
SELECT kind, symbol, exchange, bar_interval,
    count(*) FILTER (NOT deleted) AS copied_rows,
    count(*) FILTER (deleted IS NOT FALSE) AS dropped_rows,
    min(datetime) FILTER (NOT deleted) AS start_datetime,
    max(datetime) FILTER (NOT deleted) AS end_datetime
FROM stored
GROUP BY kind, symbol, exchange, bar_interval
