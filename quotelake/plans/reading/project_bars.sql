SELECT datetime, symbol, exchange, bar_interval,
    timezone('Asia/Shanghai', timezone('UTC', datetime)) AS db_datetime,
    * EXCLUDE (symbol, exchange, bar_interval, datetime, deleted),
    'DB' AS gateway_name
FROM stored_bars
WHERE NOT deleted
