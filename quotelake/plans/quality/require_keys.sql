WITH feeds AS (
    SELECT 'bar' AS kind, seq, batch_id, gateway_name, symbol, exchange, bar_interval, datetime,
        date_trunc('month', datetime)::DATE AS period
    FROM bar_feed
    UNION ALL
    SELECT 'tick', seq, batch_id, gateway_name, symbol, exchange, '', datetime, datetime::DATE
    FROM tick_feed
)
SELECT DISTINCT seq, batch_id, gateway_name, kind, symbol, exchange, bar_interval, datetime
FROM feeds
WHERE symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL OR datetime IS NULL
