SELECT symbol, exchange, bar_interval, datetime,
    timezone('Asia/Shanghai', timezone('UTC', datetime)) AS db_datetime
FROM stored_bars
WHERE NOT deleted
