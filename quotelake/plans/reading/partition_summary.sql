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
), sent AS (
    SELECT DISTINCT kind, symbol, exchange, bar_interval, datetime, period
    FROM feeds
    WHERE NOT (symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL OR datetime IS NULL)
)
SELECT kind, period,
    count(stored.datetime) AS stored_rows,
    count(*) FILTER (NOT deleted) AS live_rows,
    count(DISTINCT (symbol, exchange, bar_interval)) FILTER (NOT deleted) AS live_series,
    count(sent.datetime) AS feed_keys,
    count(*) - count(stored.datetime) AS new_keys
FROM stored FULL JOIN sent USING (kind, symbol, exchange, bar_interval, datetime, period)
GROUP BY ALL
