SELECT datetime, symbol, exchange,
    timezone('Asia/Shanghai', timezone('UTC', datetime)) AS db_datetime,
    * EXCLUDE (symbol, exchange, datetime, deleted),
    timezone('Asia/Shanghai', timezone('UTC', local_time)) AS db_local_time,
    'DB' AS gateway_name
FROM stored_ticks
WHERE NOT deleted
