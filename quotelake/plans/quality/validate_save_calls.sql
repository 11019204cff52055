WITH feeds AS (
    SELECT 'bar' AS kind, seq, batch_id, gateway_name, symbol, exchange, bar_interval, datetime,
        date_trunc('month', datetime)::DATE AS period
    FROM bar_feed
    UNION ALL
    SELECT 'tick', seq, batch_id, gateway_name, symbol, exchange, '', datetime, datetime::DATE
    FROM tick_feed
)
SELECT kind, batch_id, count(*) AS row_count,
    count(*) - count(symbol) AS null_symbol,
    count(*) - count(exchange) AS null_exchange,
    count(*) - count(bar_interval) AS null_interval,
    count(*) - count(datetime) AS null_datetime,
    null_symbol + null_exchange + null_interval + null_datetime = 0 AS accepted,
    min(seq) FILTER (
        symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL OR datetime IS NULL
    ) AS first_bad_seq
FROM (SELECT DISTINCT * FROM feeds)
GROUP BY kind, batch_id
