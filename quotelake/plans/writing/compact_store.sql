WITH stored AS (
    SELECT 'bar' AS kind, symbol, exchange, bar_interval, datetime, deleted,
        date_trunc('month', datetime)::DATE AS period
    FROM stored_bars
    UNION ALL
    SELECT 'tick', symbol, exchange, '', datetime, deleted, datetime::DATE FROM stored_ticks
), feeds AS (
    SELECT 'bar' AS kind, seq, batch_id, gateway_name, symbol, exchange, bar_interval, datetime,
        date_trunc('month', datetime)::DATE AS period
    FROM bar_feed
    UNION ALL
    SELECT 'tick', seq, batch_id, gateway_name, symbol, exchange, '', datetime, datetime::DATE
    FROM tick_feed
), rejected AS (
    SELECT * FROM feeds
    WHERE symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL OR datetime IS NULL
), written AS (
    SELECT kind, symbol, exchange, bar_interval, datetime, period, deleted FROM stored
    UNION ALL
    SELECT kind, symbol, exchange, bar_interval, datetime, period, false
    FROM feeds ANTI JOIN rejected USING (kind, batch_id)
), deletes AS (
    SELECT DISTINCT kind, symbol, exchange, if(kind = 'bar', bar_interval, '') AS bar_interval,
        true AS requested
    FROM delete_requests
)
SELECT kind, period,
    count(DISTINCT (symbol, exchange, bar_interval, datetime)) AS stored_rows,
    count(DISTINCT (symbol, exchange, bar_interval, datetime))
        FILTER (NOT deleted AND requested IS NULL) AS live_rows,
    count(DISTINCT (symbol, exchange, bar_interval))
        FILTER (NOT deleted AND requested IS NULL) AS live_series
FROM written LEFT JOIN deletes USING (kind, symbol, exchange, bar_interval)
GROUP BY kind, period
