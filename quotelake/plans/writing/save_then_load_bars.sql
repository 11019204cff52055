WITH saved AS (
    SELECT * EXCLUDE (seq, batch_id, gateway_name), false AS deleted
    FROM bar_feed
    WHERE batch_id NOT IN (
        SELECT batch_id FROM bar_feed
        WHERE symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL OR datetime IS NULL
    )
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, bar_interval, datetime ORDER BY seq DESC) = 1
), merged AS (
    SELECT * FROM stored_bars ANTI JOIN saved USING (symbol, exchange, bar_interval, datetime)
    UNION ALL BY NAME
    SELECT * FROM saved
)
SELECT datetime, row_number() OVER (ORDER BY datetime) AS position, symbol, exchange, bar_interval,
    timezone('Asia/Shanghai', timezone('UTC', datetime)) AS db_datetime,
    volume, turnover, open_interest, open_price, high_price, low_price, close_price,
    'DB' AS gateway_name
FROM merged
WHERE NOT deleted AND symbol = 'qva2501' AND exchange = 'XFA' AND bar_interval = '1h'
    AND datetime BETWEEN TIMESTAMP '2024-10-25 01:00:00' AND TIMESTAMP '2024-11-05 06:00:00'
